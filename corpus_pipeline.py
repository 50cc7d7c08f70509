"""From raw documents to training tokens: the stages of the text pipeline and a function that runs them.

Every stage takes (spark, docs, base_dir) and works on all that the stage
before it kept.  Its result is written as Parquet and read again, so a lost
executor costs at most the stage under way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiledger.llm.contamination import clean_documents
from epiledger.llm.near_texts import first_documents
from epiledger.llm.pieces import encoded_documents
from epiledger.llm.privacy import masked_documents
from epiledger.llm.quality import good_documents
from epiledger.llm.storage import stored, table

STAGES = [
    ("quality", good_documents),
    ("near_duplicates", first_documents),
    ("contamination", clean_documents),
    ("privacy", masked_documents),
    ("pieces", encoded_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of a data folder after all stages."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
