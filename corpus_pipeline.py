"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and a directory containing the ``labels`` and ``benchmark`` tables.
Every stage except the last returns exactly the ``documents`` columns and drops all others, regardless of name.
Null ``lang``, ``source`` and ``n_chars`` values pass through, texts are processed in full, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from stationflow.llm.columns import WHITESPACE_WORD_PATTERN
from stationflow.llm.corpus import freeing_shuffles
from stationflow.llm.decontamination import find_contamination
from stationflow.llm.line_dedup import remove_repeated_lines
from stationflow.llm.packing import pack_documents
from stationflow.llm.quality import evaluate_quality, learn_quality_rules
from stationflow.llm.simhash import drop_near_duplicates
from stationflow.llm.tables import (
    SCHEMAS,
    read_benchmark,
    read_documents,
    read_training_labels,
)
from stationflow.schemas import columns
from stationflow.session import build_session
from stationflow.storage.folders import Folder
from stationflow.storage.scratch import create_scratch_folder, scratch_scope

DOCUMENT_COLUMNS = columns(SCHEMAS["documents"])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the fixed or learned quality rules, including null and empty texts.

    Only the text is evaluated, so rows with null ids and duplicate rows are kept if their text passes.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    rules = learn_quality_rules(docs, read_training_labels(spark, sf_dir))
    return evaluate_quality(docs, rules).filter("kept").select(DOCUMENT_COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence.

    Modified documents have ``n_chars`` recomputed and are dropped if no words remain. Other rows pass through
    unchanged, including null and empty texts. Null ids sort last, and rows with the same id and text get the
    same result.
    """
    deduped = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = col("n_removed_lines") == 0
    recounted = deduped.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    )
    return recounted.filter(
        is_unchanged | col("text").rlike(WHITESPACE_WORD_PATTERN)
    ).select(DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Documents are linked when their SimHashes over 3-word shingles are within a Hamming distance of 3.
    Null and empty texts form one cluster, null ids sort last, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Ids are ignored. Null and empty texts are kept, as are duplicate uncontaminated rows.
    """
    flagged = find_contamination(
        docs.select(DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir)
    )
    return flagged.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into 2,048-token sequences and return the segments with their ids. Null text counts as empty."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the ``documents`` table in ``sf_dir``, writing stage outputs to the shared scratch folder."""
    return spark.read.parquet(
        run_stages(spark, sf_dir, create_scratch_folder(spark).path)
    )


def run_stages(spark: SparkSession, data_dir: str, work_dir: str) -> str:
    """Write each stage's output as Parquet under ``work_dir`` and return the final output path.

    Stages already completed in ``work_dir`` by a previous run are skipped.
    """
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage_folder = Folder.at(spark, work_dir) / name
        if not stage_folder.is_published():
            with stage_folder.publishing() as attempt, scratch_scope(), freeing_shuffles(
                spark
            ):
                stage(spark, docs, data_dir).write.parquet(attempt.folder.path)
        path = stage_folder.published().folder.path
        docs = spark.read.parquet(path)
    return path


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "work_dir", help="folder for the stages' results; a stopped run goes on there"
    )
    args = parser.parse_args()
    print(run_stages(build_session("corpus pipeline"), args.data_dir, args.work_dir))


if __name__ == "__main__":
    main()
