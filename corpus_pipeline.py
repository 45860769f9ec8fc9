"""Pipeline that turns raw documents into packed training sequences using ``siltline.llm``.

Each stage takes a Spark session, the previous stage's output, and the dataset directory. Every
stage except the last preserves its input columns.

Null and empty texts are treated as zero-word documents: they pass the toxicity filter like any
text without toxicity markers, and are near duplicates of one another. Near-duplicate removal drops
rows with a null id and keeps one row per id. Other columns may be null and have any name, texts
are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.dataset import read_table
from siltline.llm.decontamination import drop_contaminated
from siltline.llm.packing import pack_documents
from siltline.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    is_held_out,
)
from siltline.llm.simhash import drop_near_duplicates
from siltline.llm.substring_dedup import cut_repeated_windows
from siltline.llm.tokenizing import tokenizer_file
from siltline.llm.toxicity import drop_toxic, fit_toxicity
from siltline.session import materialize


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a classifier on the labeled documents and drop those more likely toxic than not."""
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return drop_toxic(
        docs, fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all repeated 35-word spans and drop documents that lose all their words."""
    return cut_repeated_windows(docs, window=35)


def filter_contaminated_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    tokenizer = tokenizer_file(PACKING_TOKENIZER)
    packed_df = pack_documents(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("benchmark_decontamination", filter_contaminated_documents),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages in order, materializing each stage's output to shared storage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
