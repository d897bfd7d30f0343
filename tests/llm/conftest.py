import pytest

from tripmesh.llm.pretokens import load_ranks


@pytest.fixture(scope="session")
def ranks():
    return load_ranks()


@pytest.fixture
def plans(monkeypatch, spark, capsys):
    """Provide a function that returns the physical plans of a DataFrame and of all checkpoints so far in the test."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    return lambda df: df.explain() or capsys.readouterr().out
