"""End-to-end jobs that compose operators, write outputs and can be safely restarted."""
