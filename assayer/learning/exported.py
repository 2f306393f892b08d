"""Validation and multi-model batch scoring for tree ensembles stored as table rows.

Each model standardises the features with ``means`` and ``scales``; a 'gb' model also projects them onto its
``components``. ``roots`` holds the index in ``nodes`` of each tree's root. An 'rf' model predicts the mean of its
trees, and a 'gb' model predicts ``intercept`` plus ``learning_rate`` times their sum.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from assayer.functions.numeric import is_true, is_finite
from assayer.operators.ordering import top_n_per_group
from assayer.operators.skew import skew_safe_join
from assayer.sources.scratch import materialize

VERSION_KEY = ["model_name", "version"]
LANE_ROWS = 1 << 15


def get_latest_model_files(files_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return the most recently saved model file for each given version, omitting versions without a file."""
    return top_n_per_group(
        files_df.join(versions_df.select(*VERSION_KEY), VERSION_KEY, "semi"),
        VERSION_KEY,
        [desc("file_id")],
    )


def is_loadable(num_features: int) -> Column:
    """Check that a model file is valid for the feature count. Child nodes must follow their parent, to prevent cycles."""

    def all_match(
        values: Column | str, predicate: Callable[[Column], Column]
    ) -> Column:
        return forall(values, lambda value: is_true(predicate(value)))

    is_boosted = col("model_type") == "gb"
    num_nodes = size("nodes")
    num_weights = size("components")
    num_inputs = when(is_boosted, num_weights / num_features).otherwise(num_features)

    def is_valid_node(node: Column, index: Column) -> Column:
        valid_children = node["left_child"].between(index + 1, num_nodes - 1) & node[
            "right_child"
        ].between(index + 1, num_nodes - 1)
        valid_split = (
            (node["input_no"] >= 0)
            & (node["input_no"] < num_inputs)
            & is_finite(node["threshold"])
            & valid_children
        )
        return when(node["input_no"].isNull(), is_finite(node["value"])).otherwise(
            valid_split
        )

    valid_means = (size("means") == num_features) & all_match("means", is_finite)
    valid_scales = (size("scales") == num_features) & all_match(
        "scales", lambda scale: is_finite(scale) & (scale > 0)
    )
    valid_components = (
        (num_weights > 0)
        & (num_weights % num_features == 0)
        & all_match("components", is_finite)
    )
    valid_type = (col("model_type") == "rf") | (
        is_boosted
        & valid_components
        & is_finite("intercept")
        & is_finite("learning_rate")
    )
    valid_roots = (size("roots") > 0) & all_match(
        "roots", lambda root: root.between(0, num_nodes - 1)
    )
    return is_true(
        valid_means
        & valid_scales
        & valid_type
        & valid_roots
        & all_match(transform("nodes", is_valid_node), lambda valid: valid)
    )


def score(
    rows: DataFrame, files_df: DataFrame, features: Sequence[str], output: str
) -> DataFrame:
    """Score each row with its model version, replacing the features with the prediction. Model files must be loadable.

    Rows and model files are cogrouped, so neither is broadcast. Salting spreads a skewed model's rows across tasks.
    """
    salt_counts_df = materialize(
        rows.groupBy(*VERSION_KEY).agg(ceil(count("*") / LANE_ROWS).alias("lanes"))
    )
    passthrough_cols = rows.drop(*features).columns
    salted_key = [*VERSION_KEY, "lane"]
    salted_df = skew_safe_join(rows, salt_counts_df, VERSION_KEY).withColumn(
        "lane", pmod(xxhash64(*passthrough_cols), col("lanes"))
    )
    replicated_df = files_df.join(salt_counts_df, VERSION_KEY).withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )

    def score_group(group: pa.Table, model_file: pa.Table) -> pa.Table:
        feature_matrix = np.column_stack(
            [group[feature].to_numpy() for feature in features]
        )
        return group.select(passthrough_cols).append_column(
            output, pa.array(_predict(model_file, feature_matrix))
        )

    schema = rows.select(*passthrough_cols, lit(0.0).alias(output)).schema.toNullable()
    return (
        salted_df.groupBy(*salted_key)
        .cogroup(replicated_df.toDF(*replicated_df.columns).groupBy(*salted_key))
        .applyInArrow(score_group, schema)
    )


def _predict(model_file: pa.Table, feature_matrix: np.ndarray) -> np.ndarray:
    means, scales, components, roots, nodes = (
        model_file[name][0].values
        for name in ("means", "scales", "components", "roots", "nodes")
    )
    inputs, is_boosted = (feature_matrix - means) / scales, model_file["model_type"][
        0
    ].as_py() == "gb"
    if is_boosted:
        # Sum term by term, because rounding in a matrix product depends on the row's position in the batch.
        weights = np.reshape(components, (-1, inputs.shape[1]))
        inputs = sum(
            column[:, None] * loadings
            for column, loadings in zip(inputs.T, weights.T, strict=True)
        )
    input_no, threshold, left, right, value = (
        field.fill_null(-1).to_numpy() for field in nodes.flatten()
    )
    total = np.zeros(len(feature_matrix))
    for root in roots.to_pylist():
        node_indices = np.full(len(feature_matrix), root)
        active_rows = np.arange(len(feature_matrix))
        while len(active_rows := active_rows[input_no[node_indices[active_rows]] >= 0]):
            node = node_indices[active_rows]
            node_indices[active_rows] = np.where(
                inputs[active_rows, input_no[node]] <= threshold[node],
                left[node],
                right[node],
            )
        total += value[node_indices]
    return (
        model_file["intercept"][0].as_py()
        + model_file["learning_rate"][0].as_py() * total
        if is_boosted
        else total / len(roots)
    )
