"""A task that dies after doing its work is run again, and must neither lose nor double anything."""

import pytest
from pyspark import TaskContext

from tallydock.llm import queries
from tests.llm.support import data_dir

QUERIES_WITH_PYTHON_TASKS = [
    queries.group_similar_embeddings,
    queries.pack_sequences,
    queries.find_nearest_neighbours,
    queries.write_token_shards,
    queries.score_toxic_passages,
    queries.remove_repeated_passages,
    queries.group_similar_documents,
    queries.format_conversations,
]


@pytest.mark.parametrize(
    "query", QUERIES_WITH_PYTHON_TASKS, ids=lambda query: query.__name__
)
def test_results_survive_the_loss_of_every_first_attempt(
    spark, monkeypatch, tmp_path, query
):
    def result():
        return sorted(map(repr, query(spark, data_dir(0.001)).collect()))

    frame = type(spark.range(0))
    map_in_arrow = frame.mapInArrow
    trace = tmp_path / "a task died"

    def unreliably(rows, function, schema):
        def run(batches):
            yield from function(batches)
            if TaskContext.get().attemptNumber() == 0:
                trace.touch()
                raise OSError("lost on purpose")

        return map_in_arrow(rows, run, schema)

    undisturbed = result()
    monkeypatch.setattr(frame, "mapInArrow", unreliably)
    assert result() == undisturbed
    assert undisturbed and trace.exists()
