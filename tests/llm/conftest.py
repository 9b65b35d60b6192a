import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(samples, tmp_path_factory):
    """Write the sample corpus with edge-case rows appended to each table and return its directory."""
    indexed_texts = list(enumerate(EDGE_CASE_TEXTS, 1_000_000))
    edge_case_vectors = [
        None,
        [],
        [0.0] * 64,
        [None] + [1.0] * 63,
        [float("nan")] * 64,
        [float("inf")] * 64,
        [0.1] * 64,
    ]
    extra_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in indexed_texts
        ],
        "labels": [
            {"doc_id": None, "toxic": 1},
            {"doc_id": 1_000_000},
            {"doc_id": -7, "toxic": 1, "quality": 1},
        ],
        "pages": [
            {"page_id": page_id, "html": text} for page_id, text in indexed_texts
        ],
        "embeddings": [
            {"vec_id": 100 * i, "embedding": vector}
            for i, vector in enumerate(edge_case_vectors, 50)
        ],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in extra_rows.items():
        sample = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        table = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the rows of each corpus table as dicts, keyed by table name."""
    table_names = ("documents", "labels", "pages", "embeddings")
    return {
        name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
