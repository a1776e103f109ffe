"""Clean a corpus of documents and pack it for training.

Poor documents go first, then exact and near duplicates; personal data is masked in what is
left, and the texts are packed into sequences of tokens. Each stage's result is written to
the shared folder and read again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.llm.exact_dedup import drop_exact_duplicates
from tablelens.llm.near_dedup import drop_near_duplicates
from tablelens.llm.packing import pack_stage
from tablelens.llm.personal_data import mask_personal_data
from tablelens.llm.quality import drop_poor_documents
from tablelens.llm.staging import staged
from tablelens.sources.feeds import read_table

#: Name and function of each stage. A function takes the session, the documents and the
#: folder with the tables; all but the last return the columns that they were given.
STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
