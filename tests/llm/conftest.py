import pytest

from shelfrank.operators import joins
from shelfrank.sources.tables import table_path
from tests.llm.support import documents, edge_case_documents
from tests.support import data_folder


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("odd_corpus"))
    documents(spark, edge_case_documents()).repartition(3).write.parquet(
        table_path(folder, "documents")
    )
    return folder


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    """Disable broadcast joins and make groups span multiple Arrow batches."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )


@pytest.fixture(params=["sample", "odd_as_if_large"])
def corpus(request, odd_corpus) -> str:
    if request.param == "sample":
        return data_folder("sf0.01")
    request.getfixturevalue("nothing_is_small")
    return odd_corpus
