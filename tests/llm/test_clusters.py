"""Test connected components with edges spread across partitions."""

import random

from kilowatch.llm.clusters import with_component
from tests.compare import assert_same_rows
from tests.llm.corpora import find_connected_components


def test_merges_components_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)),
        (7, 7),
    ]
    result = with_component(
        session.range(300).toDF("node"),
        session.createDataFrame(edges, "a long, b long"),
    )
    assert_same_rows(result, enumerate(find_connected_components(300, edges)))
