"""From raw documents to packed training sequences, stage by stage.

Toxic documents go first, then exact copies and near copies; personal data gets pseudonyms; what
is left is packed.  Each stage's result is stored before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.exact_copies import exact_copies
from wordtally.llm.near_copies import near_copies
from wordtally.llm.packing import pack, token_pieces
from wordtally.llm.pseudonyms import pseudonyms
from wordtally.llm.queries import PSEUDONYM_KEY, TOXIC_FROM
from wordtally.llm.storage import stored
from wordtally.llm.toxicity import learn_toxicity, toxicity
from wordtally.sources.tables import read_table

#: Name and mark of the column that tells rows apart; an input column of that name is left alone.
ROW = "row_number"
MARK = {"numbered_by": "corpus_pipeline"}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, does not reject."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _numbered(docs.where(toxicity(model) < TOXIC_FROM))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs, row = _with_rows(docs)
    copies = exact_copies(docs, row_id=row).where("group_size > 1")
    return _first_of_each(docs, row, copies.select(row, F.col("keep_id").alias("copies")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    docs, row = _with_rows(docs)
    return _first_of_each(docs, row, near_copies(docs, row_id=row).select(row, F.col("component_id").alias("copies")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    changed = docs.withColumn("text", pseudonyms(PSEUDONYM_KEY)["text"])
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(token_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns what the last one made."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _row_column(docs: DataFrame) -> str | None:
    return next((f.name for f in docs.schema if f.metadata == MARK), None)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a row number under a name that they don't use yet."""
    if _row_column(docs):
        return docs
    name = ROW
    while name in docs.columns:
        name = f"_{name}"
    return docs.withColumn(name, F.monotonically_increasing_id()).withMetadata(name, MARK)


def _with_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with their stored row number, as ids can repeat or be null, and its name."""
    if not _row_column(docs):
        docs = stored(_numbered(docs), "numbered-rows")
    return docs, _row_column(docs)


def _first_of_each(docs: DataFrame, row: str, groups: DataFrame) -> DataFrame:
    """Of each group of ``copies``, only the row with the smallest id; null ids come last.

    Rows outside all groups stay.  Only the few rows to drop meet the documents again.
    """
    ids = docs.select(row, F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.col(row).alias("row")).alias("member"))
    members = stored(ids.join(groups, row).select("copies", "member"), "members")
    first = members.groupBy("copies").agg(F.min("member").alias("first"), F.count("*").alias("size")).where("size > 1")
    dropped = members.join(first, "copies").where("member.row <> first.row").select(F.col("member.row").alias(row))
    return docs.join(stored(dropped, "dropped-rows"), row, "left_anti").select(docs.columns)
