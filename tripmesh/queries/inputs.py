"""Common inputs shared by several analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmesh.operators import od
from tripmesh.operators.zone_geometry import summarize_zones
from tripmesh.operators.zone_index import ZoneIndex
from tripmesh.plans.zoning_job import build_city_cells
from tripmesh.schemas import FLOWS
from tripmesh.session import work_folder
from tripmesh.sources import leg_csv, shapefiles
from tripmesh.sources.delivery import Delivery
from tripmesh.sources.tables import Dataset
from tripmesh.voronoi.diagram import build_diagram
from tripmesh.voronoi.sites import find_sites


class Study(Dataset):
    """A dataset with accessors for commonly derived tables."""

    def index(self) -> ZoneIndex:
        """Build a spatial index of the internal and external zones."""
        return od.index_flow_zones(self["zones"])

    def od_rows(self) -> DataFrame:
        """Return all legs with zone ids assigned according to their flow."""
        return od.assign_zones(self.spread("legs"), self.index())

    def trips(self) -> DataFrame:
        """Return the OD rows that have both zone ids and a parseable start time."""
        return od.trips(self.od_rows())

    def analysis_trips(self) -> DataFrame:
        """Return the trips of all flows with both endpoints matched to travel analysis zones."""
        index = ZoneIndex.build(self["zones"], ["analysis"])
        return od.trips(od.assign_zones(self.spread("legs"), index, "analysis"))

    def layer(self, name: str) -> DataFrame:
        """Return the zone records of the given layer."""
        return self["zones"].filter(f"layer = '{name}'")

    def centroids(self, layer: str) -> DataFrame:
        """Return the centroid and other geometry metrics of each zone in a layer."""
        return summarize_zones(self.layer(layer))

    def csv_delivery(self, flows: Sequence[str] = FLOWS) -> Delivery:
        """Extract the leg CSV files of the given flows to a working directory and return them as a delivery."""
        folder = work_folder(self.spark, "delivery")
        files = self["leg_csv_files"]
        leg_csv.unpack_files(files.filter(files.flow.isin(*flows)), folder)
        return Delivery.in_subfolders(self.spark, folder, flows)

    def layer_delivery(
        self, layers: Sequence[str] = ("internal", "external")
    ) -> Delivery:
        """Extract the revised zoning's shapefiles for the given layers to a working directory, as a delivery."""
        folder = work_folder(self.spark, "delivery")
        files = self["layer_shapefiles"]
        shapefiles.unpack_files(
            files.filter(files.layer.isin(*layers)), folder, "layer"
        )
        return Delivery.in_subfolders(self.spark, folder, layers)

    def sites(self) -> DataFrame:
        """Return the distinct start points of legs within the city."""
        return find_sites(self["legs"])

    def diagram(self) -> DataFrame:
        """Build the Voronoi diagram of the sites."""
        return build_diagram(self.sites())

    def cells(self) -> DataFrame:
        """Build the Voronoi cells, clipped to the city limits."""
        return build_city_cells(self["legs"], self["boundaries"])
