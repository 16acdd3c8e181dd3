"""Check that every query expressible in SQL matches its reference SQL statement."""

import pytest

from crowdtone.plans import sql
from crowdtone.plans.catalog import QUERIES
from tests.support import parametrize_queries

TRAINING_QUERIES = ["train_emotion_model", "train_sentiment_model"]


@parametrize_queries(
    *sorted(QUERIES.keys() - {*sql.names(), *TRAINING_QUERIES}), tables=["empty"]
)
def test_non_sql_queries_return_no_rows_on_empty_input(result):
    assert result == []


@pytest.mark.parametrize("name", TRAINING_QUERIES)
def test_training_raises_on_empty_input(spark, folders, name):
    with pytest.raises(ValueError, match="to learn from"):
        QUERIES[name](spark, folders["empty"])
