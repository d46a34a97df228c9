import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from milepost.llm import tables
from tests.comparison import get_physical_plan


@pytest.fixture
def jvm_only(monkeypatch) -> Callable[[DataFrame], DataFrame]:
    """Fail if a materialized table's plan uses Python or a cross join. Return the check for use on final results."""
    materialize = tables.materialize

    def check_plan(df: DataFrame) -> DataFrame:
        assert not re.search(
            r"\) \w*(Python|Pandas|Arrow|Cartesian|NestedLoop)", get_physical_plan(df)
        )
        return df

    monkeypatch.setattr(tables, "materialize", lambda df: materialize(check_plan(df)))
    return check_plan
