"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input schema. Null and empty texts are treated as the same empty text, so
deduplication keeps only one such row, as it does for fully duplicated rows. Null ids and labels
are treated as ordinary values, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from casario.llm.corpus import read_corpus_table, pack_row
from casario.llm.mixing import MixConfig, mix_sources
from casario.llm.near_dedup import NearDedup
from casario.llm.packing import pack_chunks
from casario.llm.queries import (
    EXACT_DEDUP,
    MIX_LEVELS,
    build_checksummed_chunks,
    train_toxicity_model,
    with_domain,
)
from casario.llm.toxicity import drop_toxic
from casario.session import build_session
from casario.sources.storage import ScratchTable

# Mixing follows deduplication, so approach the target weights by downsampling, never upsampling.
SINGLE_PASS_MIX = MixConfig(MIX_LEVELS, corpus_share=0.6, max_epochs=1)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the largest id."""
    return EXACT_DEDUP.drop_copies(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return NearDedup().drop_copies(docs)


def sample_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents so that domains, languages and sources approach their target weights."""
    labelled_docs = with_domain(
        docs.select(pack_row(), "doc_id", "text", "lang", "source")
    )
    return mix_sources(labelled_docs, SINGLE_PASS_MIX).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ids, to a position in a training sequence."""
    packed = pack_chunks(build_checksummed_chunks(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", sample_to_target_weights),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized to shared storage and deleted once the next stage completes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = ScratchTable(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.remove()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_path")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_path)
