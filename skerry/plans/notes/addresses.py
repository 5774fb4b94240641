"""Build training tables from CSV files whose first column is inline text or a document URI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators.lookup import Lookup
from skerry.plans.documents.uploads import object_uri
from skerry.sources.catalog import replace_table
from skerry.sources.csv_files import read_csv
from skerry.workspace import pin


def import_texts_and_uris(
    spark: SparkSession, path: str, objects: DataFrame, table: str, scheme: str = "gs"
) -> DataFrame:
    """Load headerless ``source``, ``label`` records into a training table and return each with its outcome.

    The ``outcome`` is ``inline`` if the source itself is the ``content``, or ``fetched`` if it is the URI of a
    row in ``objects`` with a non-null body. If several objects match, the lowest ``object_id`` is used.
    ``empty`` and ``not_found`` records are written to ``<table>_rejected`` instead of failing the job.

    Inline texts and unreferenced object bodies are not shuffled.
    """
    records = read_csv(
        spark, path, "source string, label string", header=False, multiline=True
    )
    source = F.col("source")
    content = F.col("content")
    is_inline = F.coalesce(~source.startswith(f"{scheme}://"), F.lit(False))
    inline_df = records.filter(is_inline).withColumns(
        {"outcome": F.lit("inline"), "content": source}
    )

    unresolved_df = pin(records.filter(~is_inline))
    uri = object_uri(F.col("bucket_name"), F.col("object_name"), scheme)
    documents = objects.filter(F.col("body").isNotNull()).select(
        uri.alias("source"), "object_id", "body"
    )
    referenced_df = Lookup(unresolved_df.select(source).distinct(), ["source"]).join(
        documents, "left_semi"
    )
    body_lookup = Lookup(
        referenced_df.groupBy(source).agg(
            F.min_by("body", "object_id").alias("content")
        ),
        ["source"],
    )
    outcome = (
        F.when(source.isNull(), "empty")
        .when(content.isNull(), "not_found")
        .otherwise("fetched")
    )
    resolved_df = body_lookup.join(unresolved_df, "left").select(
        source, "label", outcome.alias("outcome"), content
    )

    replace_table(inline_df.unionByName(resolved_df.filter(content.isNotNull())), table)
    replace_table(resolved_df.filter(content.isNull()), f"{table}_rejected")
    return spark.table(table).unionByName(spark.table(f"{table}_rejected"))
