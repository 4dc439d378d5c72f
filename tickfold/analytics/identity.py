"""Entity resolution for relisted companies, using identifiers shared by their old and new ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tickfold.functions.text import normalize_code
from tickfold.operators.components import connected_components
from tickfold.operators.joins import salted_join
from tickfold.operators.reshape import unpivot

IDENTIFIER_COLUMNS = ("ticker", "bloomberg_code", "isin")


def find_identity_groups(equities: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each equity with the minimum id and size of its connected component of shared codes.

    Codes are compared within the same column, ignoring padding and ASCII case. Equities sharing a
    code are linked only to the one with the lowest id, so common codes avoid a pairwise explosion.
    """
    enriched_df = equities.join(instruments.select("id", "isin"), "id", "left")
    codes_df = unpivot(
        enriched_df,
        ["id"],
        {name: normalize_code(col(name)) for name in IDENTIFIER_COLUMNS},
    )
    codes_df = codes_df.where(col("value") != "")
    min_ids_df = codes_df.groupBy("name", "value").agg(F.min("id").alias("first"))
    edges_df = salted_join(codes_df, min_ids_df, ["name", "value"]).select(
        "id", "first"
    )

    components_df = connected_components(edges_df.toDF("a", "b")).withColumnRenamed(
        "node", "id"
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("id").alias("lowest"), count("id").alias("size")
    )
    return equities.join(
        salted_join(components_df, groups_df, ["component"]), "id", "left"
    ).select(
        "id",
        coalesce("lowest", "id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
