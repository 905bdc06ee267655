import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyworks.llm.subwords import SubwordEncoder
from tests.llm.texts import EDGE_CASE_DOCUMENTS

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = "score label row node document key_id key_hash leaks copy rate spans lines ids count a.b".split()


@pytest.fixture
def documents(frame):
    return lambda rows: frame("doc_id long, text string", rows)


@pytest.fixture
def odd_documents(documents):
    extra_cols = [F.lit(name).alias(name) for name in CLASHING_NAMES]
    source_col = F.expr("IF(doc_id % 2 = 0, 'even', NULL) AS source")
    return documents(EDGE_CASE_DOCUMENTS).select("*", source_col, *extra_cols)


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return the path to the sample corpus directory."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample):
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    )


@pytest.fixture(scope="session")
def encoder():
    return SubwordEncoder()
