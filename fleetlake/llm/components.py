"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, when

from fleetlake.llm.scratch import ScratchTables
from fleetlake.llm.skew import n_rows, salted_join


def find_connected_components(
    input_edges: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; a root is the smallest node in its component.

    ``input_edges`` has two node columns. The edge count never grows, the iteration count is
    logarithmic in component size, and salting spreads a high-degree node's edges across tasks.
    """
    src_col, dst_col = input_edges.columns
    high, low = col("high"), col("low")
    directed_edges = input_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = scratch.save(directed_edges.filter(high != low).distinct())
    while True:
        nodes = scratch.save(
            edges.select(explode(array(high, low)).alias("node"), low)
            .groupBy("node")
            .agg(F.min(low).alias("least"), n_rows())
        )
        if not nodes.filter((col("least") < col("node")) & (col("n_rows") > 1)).count():
            return edges.toDF("node", "root")
        edges_with_min = salted_join(
            edges, nodes.withColumnRenamed("node", "low"), ["low"], ["high"]
        )
        large_star = scratch.save(
            edges_with_min.select(high, col("least").alias("low")).distinct()
        )

        min_neighbours = large_star.groupBy("high").agg(
            F.min(low).alias("least"), n_rows()
        )
        new_high = when(low == col("least"), high).otherwise(low)
        large_star_with_min = salted_join(large_star, min_neighbours, ["high"], ["low"])
        small_star = scratch.save(
            large_star_with_min.select(new_high, "least").toDF("high", "low").distinct()
        )
        scratch.drop(edges, nodes, large_star)
        edges = small_star
