"""Queries that run each corpus operator on a full dataset table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.dataset import read_table
from siltline.llm.corpus import text_bytes
from siltline.llm.decontamination import find_leaks
from siltline.llm.licenses import scan_licenses
from siltline.llm.neighbours import nearest_neighbours
from siltline.llm.packing import num_buckets_for, pack_pieces
from siltline.llm.sharding import assign_shards
from siltline.llm.simhash import cluster_near_duplicates
from siltline.llm.substring_dedup import remove_repeated_windows
from siltline.llm.suffix_dedup import remove_duplicate_substrings
from siltline.llm.token_counts import count_tokens, read_pieces
from siltline.llm.tokenizing import token_pieces, tokenizer_file
from siltline.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 16
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# License names whose exact matches are reported separately from all other notices.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of each vector with an id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, with shards balanced by row count."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(manifest, SHARDS, order_by=manifest.columns).select(
        *manifest.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows and summarize each document's remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # The pattern skips single spaces, which are by far the most common separator.
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return remove_repeated_windows(docs, window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count and log probability of each document's most likely segmentation."""
    pieces = read_pieces(tokenizer_file(COUNTING_VOCABULARY))
    return count_tokens(read_table(spark, data_dir, "documents"), pieces)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = token_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksummed, SEQUENCE_TOKENS, num_buckets_for(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item, find documents containing at least 80% of its five-word shingles."""
    items = read_table(spark, data_dir, "benchmark")
    return find_leaks(read_table(spark, data_dir, "documents"), items)


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarize what remains of each."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its cluster.

    Clusters are connected components of fingerprints within a Hamming distance of 4.
    """
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), 4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    nearest_example = F.get("evidence", 0)
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("markers", ",").alias("markers"),
        nearest_example["doc_id"].alias("nearest_example"),
        nearest_example["similarity"].alias("similarity"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact ``BASE_PHRASES`` matches and all licenses detected in it.

    The score is the similarity of the closest notice, or 0 if there is none.
    """

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.notice.isin(*BASE_PHRASES)
    )
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            F.array_size("base").cast("long").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
        )
    )
