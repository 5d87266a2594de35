"""Tests for the on-disk format of saved random forest models."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.models.forest import ForestModels, ForestSettings
from creditloom.models.forest_nodes import NODE_DTYPE
from creditloom.models.training_sets import TrainingSets


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 300, numPartitions=2).selectExpr(
        "id", "pmod(hash(id), 2) AS label", "id % 37 AS x"
    )


@pytest.fixture(scope="module")
def saved(spark, rows, tmp_path_factory):
    fitted_models = ForestModels.fit(
        TrainingSets.of(rows, "id", ["x"]), [ForestSettings(n_trees=2)]
    )
    model_dir = tmp_path_factory.mktemp("forest")
    return fitted_models, model_dir, fitted_models.export(spark, str(model_dir))


def test_saved_nodes_match_in_memory_format(saved):
    fitted_models, model_dir, _ = saved
    saved_subtrees = (
        pq.read_table(model_dir / "subtrees").drop_columns("wave").sort_by("address")
    )
    assert (
        saved_subtrees.to_pylist()
        == fitted_models.waves[0].subtrees.toArrow().sort_by("address").to_pylist()
    )


def test_loads_forest_saved_in_legacy_array_format(spark, rows, saved, tmp_path):
    fitted_models, model_dir, state = saved
    for name in ("crown", "plots", "subtrees"):
        table = pq.read_table(model_dir / name)
        columns = dict(zip(table.column_names, table.columns))
        for field in columns.keys() & NODE_DTYPE.names:
            columns[field] = [
                np.frombuffer(value, NODE_DTYPE[field])
                for value in table[field].to_pylist()
            ]
        pq.write_to_dataset(pa.table(columns), tmp_path / name)
    legacy_state = {key: state[key] for key in ("edges", "candidates", "waves")}
    loaded_models = ForestModels.restore(
        spark, str(tmp_path), fitted_models.features, legacy_state
    )
    assert sorted(loaded_models.score(rows).collect()) == sorted(
        fitted_models.score(rows).collect()
    )
