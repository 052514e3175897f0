"""Compare queries with reference SQL that uses none of their hashes, signatures, grids or suffixes."""

import pytest

from lurelake.llm import queries
from lurelake.queries.statements import statement
from tests.comparison import run_sql


@pytest.mark.parametrize(
    "name", sorted(path.stem for path in queries.SQL_FOLDER.glob("*.sql"))
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(sample_dir, statement(name, [queries.SQL_FOLDER]))
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    sort_key = actual.column_names[0]
    assert actual.column_names == expected.column_names
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )
