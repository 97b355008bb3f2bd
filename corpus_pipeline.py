"""From raw documents to token ids: filter by quality, remove copies and near copies, mix the sources, and encode.

Each stage is materialized as Parquet and read back by the next, so losing an executor recomputes at most part of one
stage. An interrupted run resumes after its last completed stage when restarted.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS TARGET
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally import LedgerError, build_session
from blocktally.llm.byte_bpe import BytePairCodec
from blocktally.llm.exact_dedup import drop_exact_duplicates
from blocktally.llm.jaccard import JaccardJoin
from blocktally.llm.mixing import assign_cyclic_weights, mix_sources
from blocktally.llm.quality import drop_low_quality
from blocktally.llm.queries import (
    BYTE_BPE_RANKS_FILE,
    SOURCE_WEIGHTS,
    read_table,
    resolve_tokenizer_path,
)
from blocktally.storage import STAGING_DIR, Folder, fingerprint, job_folder

_RECEIPT_FILE = "_receipt.json"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, which are calibrated per language on the corpus's ``labels``."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ID. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each cluster.

    Documents are linked at a Jaccard threshold of 0.8 on five-word shingles. Documents with no words are always kept.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).representatives()


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources by ``SOURCE_WEIGHTS``, using the input word count as the budget.

    Each row appears at most three times. Rows with no words are dropped.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``n_tokens``.

    ``round_trips`` is true if the tokens decode to the original text. Null text is encoded as an empty string.
    """
    encoded_df = BytePairCodec(
        resolve_tokenizer_path(BYTE_BPE_RANKS_FILE)
    ).encode_checked(docs)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("source_mix", source_mix),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is published to ``target/corpus_pipeline/<stage>`` on completion, or to a new directory in
    shared storage if no target is given. Rerunning with the same target runs only the missing stages, and raises an
    error if the corpus files have changed. An empty corpus produces empty tables.
    """
    job_dir = job_folder(spark, target, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    if target:
        file_listings = {
            table: Folder(spark, f"{sf_dir}/{table}.parquet").listing()
            for table in ("documents", "labels")
        }
        job_dir.claim(
            {
                "corpus": fingerprint(file_listings),
                "stages": [name for name, _ in STAGES],
            }
        )
    for name, stage in STAGES:
        if not (job_dir / name).exists():
            _write_stage(stage(spark, docs, sf_dir), job_dir, name)
        docs = _read_stage(job_dir, name)
    return docs


def _write_stage(df: DataFrame, job_dir: Folder, name: str) -> None:
    attempt_path = f"{STAGING_DIR}/{uuid.uuid4().hex}"
    staging_dir = job_dir / attempt_path
    staging_dir.writer(df).parquet(staging_dir.path)
    staging_dir.write_json(_RECEIPT_FILE, {"attempt": attempt_path})
    staging_dir.publish_as(job_dir / name)


def _read_stage(job_dir: Folder, name: str) -> DataFrame:
    """Read a completed stage. Renames are not atomic on object stores, so its staging directory must also be gone."""
    output_dir = job_dir / name
    if (
        not (output_dir / _RECEIPT_FILE).exists()
        or (job_dir / output_dir.read_json(_RECEIPT_FILE)["attempt"]).exists()
    ):
        raise LedgerError(
            f"{output_dir.path} does not hold a whole stage; choose another target"
        )
    return job_dir.spark.read.parquet(output_dir.path)


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="folder for the stages' tables")
    args = parser.parse_args()
    encoded_df = run(build_session(), args.corpus, args.target)
    encoded_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
