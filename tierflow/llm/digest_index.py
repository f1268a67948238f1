"""Exact deduplication against a persistent digest index."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.text import ascii_lower, read_documents
from tierflow.session import shared_dir


class DigestIndex:
    """A table of text digests, bucketed and sorted by digest, one row per distinct text.

    ``digest`` is the SHA-256 of the text in UTF-8 after lower-casing A-Z. ``keep_id`` names the
    document that stands for the text. Because the table is bucketed on the join key, a batch is
    compared with it by a merge join that never shuffles the index. Each file is sorted.

    A new table gets ``buckets`` buckets, or else as many as Spark has shuffle partitions, so that a task
    writes one bucket. An existing table keeps its number.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int | None = None):
        self.spark, self.table = spark, table
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if spark.catalog.tableExists(table):
            stored = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
            self.buckets = int(stored["data_type"]) if stored else self.buckets

    @staticmethod
    def digests(docs: DataFrame) -> DataFrame:
        """doc_id and digest of each row; a null text counts as empty."""
        text = F.coalesce(docs["text"], F.lit(""))
        return docs.select(docs["doc_id"], F.sha2(ascii_lower(text).cast("binary"), 256).alias("digest"))

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, digests: DataFrame, batch: str) -> None:
        """Add the texts that the index lacks, each under its largest doc_id in this batch.

        Texts already indexed keep their document and batch, so a repeated batch changes nothing.
        The batch is reduced to one row per text before it is joined; a text with very many
        copies costs no more than others.
        """
        fresh = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        fresh = fresh.withColumn("batch", F.lit(batch))
        if self.spark.catalog.tableExists(self.table):
            fresh = fresh.join(self.rows().select("digest"), "digest", "left_anti")
        (
            fresh.repartition(self.buckets, "digest")
            .write.bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .format("parquet")
            .mode("append")
            .saveAsTable(self.table)
        )

    def resolve(self, digests: DataFrame) -> DataFrame:
        """Every row of a batch that was appended, with the row that stays for its text.

        Columns: doc_id, keep_id, group_size (rows of the batch with that text), kept,
        text_sha256. If the staying row itself is repeated, one of its copies is kept. A text
        whose rows all lack a doc_id keeps one row, with keep_id null.
        """
        # Counting per (text, document) first leaves small groups even for the commonest text.
        per_doc = digests.groupBy("digest", "doc_id").agg(F.count("*").alias("copies"))
        sizes = per_doc.groupBy("digest").agg(F.sum("copies").alias("group_size"))
        # Dealt out anew, so that adaptive execution may split the join at a hot digest.
        one_per_text = self.rows().join(sizes, "digest")
        return (
            per_doc.join(one_per_text.hint("rebalance"), "digest")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(
                "doc_id",
                "keep_id",
                "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                F.col("digest").alias("text_sha256"),
            )
        )


def drop_copies(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """The rows of ``docs`` that stay: one per text that no earlier batch brought into ``index``.

    Adds the new texts to ``index`` under the name ``batch``. A run that is repeated under the same
    name after a failure gives the same rows again. All columns are kept, whatever their names.
    """
    index.append_new(index.digests(docs), batch)
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"),
        docs["doc_id"].alias("doc_id"),
        F.sha2(ascii_lower(text).cast("binary"), 256).alias("digest"),
    )
    stay = index.rows().where(F.col("batch") == batch).select("digest", "keep_id")
    found = rows.join(stay.hint("rebalance"), "digest").where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    # Only repeated rows of the staying document are left to choose from.
    one = Window.partitionBy("digest").orderBy("doc_id")
    return found.withColumn("n", F.row_number().over(one)).where("n = 1").select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Each document with the copy that stays for its text, through a new digest index.

    The documents enter the index in ``batches`` of descending doc_id, rows without one last. A text
    that an earlier batch brought is not added again, so the largest doc_id stands for it.
    """
    name = uuid.uuid4().hex[:12]
    index, path = DigestIndex(spark, f"text_digests_{name}"), f"{shared_dir(spark)}/digests-{name}"
    index.digests(read_documents(spark, tables_dir)).write.parquet(path)
    digests = spark.read.parquet(path)
    shares = [i / batches for i in range(1, batches)]
    cuts = digests.agg(F.percentile_approx("doc_id", shares)).first()[0] if shares else []
    above = None
    for cut in sorted(set(cuts or []), reverse=True):
        rows = F.col("doc_id") >= cut
        index.append_new(digests.where(rows if above is None else rows & (F.col("doc_id") < above)), f"from {cut}")
        above = cut
    rest = F.lit(True) if above is None else F.col("doc_id").isNull() | (F.col("doc_id") < above)
    index.append_new(digests.where(rest), "rest")
    return index.resolve(digests)
