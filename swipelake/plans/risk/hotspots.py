"""Grid-based detection of geographic payment hotspots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.geo import has_valid_location
from swipelake.operators.graph import with_component_totals
from swipelake.sources.tables import read_table
from swipelake.workspace import materialize

# (north, east) offsets to four of a cell's eight neighbours. Adjacency is symmetric, which covers the other four.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_hotspots(
    silver: DataFrame,
    cells_per_degree: int = 8,
    min_rows: int = 3,
    share_denominator: int = 10_000,
) -> DataFrame:
    """Return each dense grid cell with its hotspot's lowest-numbered cell, cell count and row count.

    A cell is dense if it has at least `min_rows` rows and at least 1 / `share_denominator` of all rows with a valid
    location. Dense cells connected by an edge or a corner, including across the antimeridian, form a hotspot.
    """
    grid_width = 360 * cells_per_degree
    x_offset = 180 * cells_per_degree

    def encode_cell(y: Column, x: Column) -> Column:
        """Return the row-major cell ID, which sorts in (y, x) order. `x` wraps at the antimeridian."""
        return y * grid_width + F.pmod(x + x_offset, F.lit(grid_width))

    def decode_cell(id_column: str) -> tuple[Column, Column]:
        y = F.floor(F.col(id_column) / grid_width)
        x = F.pmod(id_column, F.lit(grid_width)) - x_offset
        return y.cast("int").alias(f"{id_column}_y"), x.cast("int").alias(
            f"{id_column}_x"
        )

    cell_id = encode_cell(
        F.floor(F.col("lat") * cells_per_degree),
        F.floor(F.col("lon") * cells_per_degree),
    )
    cells = materialize(
        silver.filter(has_valid_location())
        .groupBy(cell_id.alias("cell"))
        .agg(F.count("*").alias("cell_rows"))
    )
    row_count = F.col("cell_rows")
    dense_cells = materialize(
        cells.filter(
            (row_count >= min_rows)
            & (row_count * share_denominator >= cells.agg(F.sum(row_count)).scalar())
        )
    )

    y, x = decode_cell("cell")
    neighbours = F.array(
        *(
            encode_cell(y.cast("bigint") + north, x + east)
            for north, east in _NEIGHBOUR_OFFSETS
        )
    )
    edges = dense_cells.select(
        F.col("cell").alias("a"), F.explode(neighbours).alias("b")
    )
    edges = edges.join(dense_cells.select(F.col("cell").alias("b")), "b", "left_semi")
    measures = (
        F.min("cell").alias("hotspot"),
        F.count("*").alias("hotspot_cells"),
        F.sum(row_count).alias("hotspot_rows"),
    )
    hotspots = with_component_totals(dense_cells, "cell", edges, *measures)
    return hotspots.select(
        *decode_cell("cell"),
        "cell_rows",
        *decode_cell("hotspot"),
        "hotspot_cells",
        "hotspot_rows",
    )


def payment_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense grid cells, each 1/8 degree wide, into payment hotspots."""
    return find_hotspots(read_table(spark, data_dir, "silver_history"))
