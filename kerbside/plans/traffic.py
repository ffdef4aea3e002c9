"""Jobs that process roadside traffic counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.places import BoundingBox, within_box
from kerbside.sources.outputs import Outputs
from kerbside.sources.tables import read_table
from kerbside.workspace import checkpoint_dataframe

STUDY_AREA = BoundingBox(south=51.1, north=51.2, west=0.0, east=0.3)


def traffic_count_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    box: BoundingBox = STUDY_AREA,
) -> DataFrame:
    """Return the distinct traffic count sites inside ``box`` and write them to the ``sites`` CSV.

    The empty column ``a`` is a placeholder for manual annotations.
    """
    counts = within_box(
        read_table(spark, data_dir, "traffic_counts"), BoundingBox(*box)
    )
    sites = checkpoint_dataframe(
        counts.select("latitude", "longitude", F.lit("").alias("a")).distinct()
    )
    Outputs(spark, "traffic_count_sites", output_dir).csv("sites", sites)
    return sites
