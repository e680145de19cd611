"""Build packed training sequences from raw documents: ``corpus_pipeline.py SOURCE_DIR OUTPUT_DIR``.

Each stage takes the session, the previous stage's output and the source table directory. Every
stage but the last is a filter that returns input rows unchanged, including any extra columns.
The first stage drops documents whose text is null or has no words. Duplicate rows are reduced to
one, null ids rank last in tie-breaks, and empty input produces no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import queries
from tallymill.llm.exact_dedup import drop_exact_duplicates
from tallymill.llm.mixing import fit_mixture
from tallymill.llm.near_dedup import NearDuplicateFinder
from tallymill.llm.packing import assemble_sequences
from tallymill.llm.quality import train_quality_model
from tallymill.session import build_session
from tallymill.sources.scratch import materialize, scratch_folder

# Fraction of tokens retained by the mixing stage. It leaves room to reach the target weights
# without upsampling, which would reintroduce the duplicates removed by earlier stages.
MIX_BUDGET = 0.6


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the co-trained quality classifier."""
    return train_quality_model(docs, queries.labels(spark, sf_dir)).keep(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping one document per distinct text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one document per cluster."""
    return NearDuplicateFinder().drop(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match each language's target share of tokens."""
    examples = queries.build_domain_examples(docs, queries.labels(spark, sf_dir))
    mixture = fit_mixture(
        docs, examples, queries.LANGUAGE_WEIGHTS, MIX_BUDGET, max_rate=1
    )
    return mixture.sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, sequence and position within it."""
    return queries.build_packing_plan(docs, with_ids=True)


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed chunks.

    Each stage's output is materialized to shared storage, so losing an executor never causes an
    earlier stage to be recomputed.
    """
    docs = queries.documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Write the training sequences of a corpus as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.source_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
