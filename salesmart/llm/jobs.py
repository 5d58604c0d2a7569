"""Ready-to-run corpus jobs over a folder that holds the tables as Parquet.

Each job takes (spark, folder) and returns one row per document, with digests in place of
texts and spans so that results are small and easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontaminate import find_items
from salesmart.llm.language_id import identify_language, learn_languages
from salesmart.llm.line_index import LineIndex
from salesmart.llm.packing import pack, token_pieces
from salesmart.llm.personal_data import PATTERN_KINDS, find_personal_data
from salesmart.llm.piece_tokens import encode_and_decode
from salesmart.llm.ranked_search import search
from salesmart.llm.repeats import remove_repeats
from salesmart.llm.simhash import near_duplicate_groups
from salesmart.llm.token_files import read_token_files, token_checksums, write_token_files
from salesmart.session import new_work_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
#: Written after each document in token files.
END_OF_DOCUMENT = 1
#: Tokens of a packed training sequence, and the token that closes each document in it.
SEQUENCE_LENGTH = 2048
END_IN_SEQUENCE = 0


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the SentencePiece model and decode them again."""
    done = encode_and_decode(documents(spark, folder).select("doc_id", "text"), tokenizer_file(PIECE_MODEL))
    return done.select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("piece_text", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles, grouped at four or fewer differing bits."""
    groups = near_duplicate_groups(documents(spark, folder), words=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents take no part in learning."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = learn_languages(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), known).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_margin").alias("score")
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list each one's place and checksum from them."""
    out = new_work_folder(spark, "tokens")
    write_token_files(documents(spark, folder), tokenizer_file(WORD_TOKENIZER), out, END_OF_DOCUMENT)
    return token_checksums(read_token_files(spark, out))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece with its place."""
    out = new_work_folder(spark, "pieces")
    token_pieces(
        documents(spark, folder), tokenizer_file(WORD_TOKENIZER), SEQUENCE_LENGTH, END_IN_SEQUENCE
    ).write.option("compression", "zstd").parquet(out)
    return pack(token_checksums(spark.read.parquet(out)), SEQUENCE_LENGTH).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, by weighted terms."""
    return search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), 20)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Add all documents to a new line index, in two batches, and drop lines that an earlier one holds."""
    docs = documents(spark, folder).select("doc_id", "text")
    index = LineIndex(spark, new_work_folder(spark, "lines"))
    index.add(docs, batches=2)
    return index.deduplicate(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Places in all documents where a benchmark item occurs, one row each."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_items(documents(spark, folder).select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once out of all documents."""
    cut = remove_repeats(documents(spark, folder), 200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by pattern, and all spans as kind:start:end."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"))
    fixed = F.filter("personal_data", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(fixed) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in PATTERN_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed("personal_data").alias("spans")
    )
