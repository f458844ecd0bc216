import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_sql(data_dir):
    """Return a function that runs DuckDB SQL against the dataset's `documents` and `embeddings` tables."""
    conn = duckdb.connect(config={"temp_directory": ""})
    for name in ("documents", "embeddings"):
        conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return lambda query: conn.sql(query).to_arrow_table()
