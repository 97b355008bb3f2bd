"""Queries that run each text operator on a corpus: a folder with the tables ``documents``, ``labels`` and ``pages``.

Results have one row per document or page, with digests in place of texts and token ids, so that they can be stored
and compared across runs. Queries that can be expressed in SQL have a ``.sql`` file of the same name next to this module.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.llm.byte_bpe import BytePairCodec
from blocktally.llm.columns import lower_ascii, null_to_empty, word_count
from blocktally.llm.exact_dedup import mark_exact_duplicates
from blocktally.llm.jaccard import JaccardJoin
from blocktally.llm.json_tokenizer import JsonTokenizer
from blocktally.llm.mixing import allocate_copies, assign_cyclic_weights
from blocktally.llm.quality import calibrate_thresholds
from blocktally.llm.text_statistics import with_text_statistics
from blocktally.llm.token_files import read_token_files, write_token_files
from blocktally.llm.toxicity import fit_toxicity
from blocktally.llm.unigram import UnigramCounter
from blocktally.llm.warc_reader import read_warc, resolve_revisits
from blocktally.llm.warc_writer import PAGE_ID_FIELD, write_warc
from blocktally.storage import checkpoint, job_folder

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{corpus}/{table}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def warc_round_trip(
    spark: SparkSession, corpus: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC and read back each page's record type and the size and SHA-256 of its full payload.

    Revisit records take their size and digest from the original response, whose page id is in ``refers_to``.
    """
    folder = job_folder(spark, target, "warc_round_trip").path
    write_warc(read_table(spark, corpus, "pages"), folder)
    records = read_warc(spark, folder).selectExpr(
        f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "if(record_type = 'revisit', original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def token_counts(
    spark: SparkSession, corpus: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model over the ranked pieces of ``PIECE_MODEL_FILE``."""
    counter = UnigramCounter.from_sentencepiece(
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir), ranked=True
    )
    return counter.count(read_table(spark, corpus, "documents")).select(
        "doc_id", "n_tokens"
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Resample the corpus to ``SOURCE_WEIGHTS`` at its full word count. ``taken`` is the words sampled per document."""
    documents = read_table(spark, corpus, "documents")
    doc_sizes = checkpoint(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    allocated = allocate_copies(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), size=F.col("size")
    )
    return allocated.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def toxicity_scores(
    spark: SparkSession, corpus: str, *, cutoff: float = 0.3
) -> DataFrame:
    """Score every document and locate its toxic sentences. A quarter of the documents is ``held_out`` from training."""
    documents = read_table(spark, corpus, "documents")
    held_out = F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    model = fit_toxicity(
        documents, read_table(spark, corpus, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= cutoff).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def byte_bpe_round_trip(
    spark: SparkSession, corpus: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and the SHA-256 of its ids and decoded bytes."""
    codec = BytePairCodec(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir))
    return codec.decode(
        codec.encode(read_table(spark, corpus, "documents"))
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def jaccard_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Find connected components of near-duplicate documents (Jaccard similarity >= 0.85 on four-word shingles)."""
    return JaccardJoin(
        read_table(spark, corpus, "documents"), shingle_words=4, threshold=0.85
    ).components()


def exact_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case, and mark the largest id in each group as kept."""
    digest = F.sha2(lower_ascii(null_to_empty("text")), 256).alias("text_sha256")
    documents = read_table(spark, corpus, "documents").select("doc_id", "text", digest)
    marked = mark_exact_duplicates(documents, keep=F.max, ignore_case=True)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute text statistics for every document and apply the quality rules calibrated for its language."""
    documents = read_table(spark, corpus, "documents").select("doc_id", "lang", "text")
    doc_stats = checkpoint(with_text_statistics(documents).drop("text"))
    evaluated = calibrate_thresholds(
        doc_stats, read_table(spark, corpus, "labels")
    ).judge(doc_stats)
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *stat_columns, "base_failed", "kept", "failed_rules"
    )


def token_file_round_trip(
    spark: SparkSession,
    corpus: str,
    target: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, each terminated by token id 1, and read back their offsets and checksums."""
    tokenizer = JsonTokenizer(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), by_word=True
    )
    folder = job_folder(spark, target, "token_file_round_trip").path
    write_token_files(
        read_table(spark, corpus, "documents"), tokenizer, folder, end_id=1
    )
    tokenized = read_token_files(spark, folder, as_bytes=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
