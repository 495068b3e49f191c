"""Gradient-boosted trees, trained by distributed histogram aggregation.

Each pass over the training data computes gradient histograms per partition and merges them; the
data stays on the executors. ``pyspark.ml.GBTClassifier`` has no leaf limit, regularization or
per-tree column sampling, and makes one pass per level of every tree of every trial: about 8,000 for
a ten-trial search. This implementation takes about one pass per boosting round:

* All models in a hyperparameter search share each pass.
* Tree growth is pipelined: a model starts one tree and finishes at most one per pass. The new tree
  grows its root while older trees grow their deeper levels. Leaf values are computed in the pass
  that finishes a tree, so they account for all preceding trees.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame

from holdfast.functions.draws import DEFAULT_SEED, Draws
from holdfast.models import histograms
from holdfast.models.classifiers import TreeEnsemble
from holdfast.models.examples import Examples
from holdfast.models.growth import BoostingSettings, Candidates, GrowingTree
from holdfast.models.histograms import InputBins, Update
from holdfast.models.trees import Tree
from holdfast.operators.quantiles import exact_quantiles
from holdfast.session import materialize

# Session config for the number of quantile bins per numeric input. Splits fall on bin edges.
NUMERIC_BINS_CONF = "spark.holdfast.numericBins"
DEFAULT_NUMERIC_BINS = 32

# Tasks replay the trees finished since the last checkpoint, so checkpoints bound that work.
PASSES_PER_CHECKPOINT = 10
# Above this many tasks, histograms are merged in a shuffle before being collected to the driver.
MAX_FETCHED_TASKS = 16
# A pass is split into several jobs if its histograms would exceed this many cells (24 bytes each).
MAX_HISTOGRAM_CELLS = 8_000_000


class Booster:
    """Bins the training examples once, then fits any number of models on them."""

    def __init__(self, examples: Examples, seed: int = DEFAULT_SEED):
        examples.require_both_classes()
        self._examples, self._seed = examples, seed
        self._candidates = Candidates(_compute_input_bins(examples))
        self._tasks = examples.tasks
        positives = examples.train_positives
        self._base_margin = math.log(positives / (examples.train_rows - positives))

    def fit(self, settings: Sequence[BoostingSettings]) -> list[TreeEnsemble]:
        """Fit one model per entry in ``settings``, with the same result as fitting each alone."""
        models = [
            _ModelState(i, params, self._candidates, self._seed)
            for i, params in enumerate(settings)
        ]
        blocks = self._binned_examples(len(models))
        updates: list[Update] = []
        for pass_no in count(1):
            active_trees = [tree for model in models for tree in model.start_tree()]
            if not active_trees:
                break
            if pass_no % PASSES_PER_CHECKPOINT == 0 and any(
                model.unstarted for model in models
            ):
                prev_blocks = blocks
                inputs = self._candidates.inputs
                blocks = _checkpoint_blocks(
                    prev_blocks,
                    partial(histograms.apply_updates, inputs=inputs, updates=updates),
                )
                prev_blocks.unpersist()
                updates = []
            for trees in self._within_memory(active_trees):
                self._grow(blocks, updates, trees)
            updates += [
                tree.update() for model in models for tree in model.finish_tree()
            ]
        blocks.unpersist()
        encoder = self._examples.encoder
        return [
            TreeEnsemble(self._base_margin, model.trees, encoder.signature, encoder)
            for model in models
        ]

    def _binned_examples(self, model_count: int) -> DataFrame:
        examples = self._examples
        sampling_bits = Draws(examples.key, self._seed).bits("row sample").alias("bits")
        assign_bins = partial(
            histograms.bin_examples,
            inputs=self._candidates.inputs,
            margins=[self._base_margin] * model_count,
        )
        train_df = examples.train.select(
            sampling_bits, "label", *examples.encoder.signature
        )
        return _checkpoint_blocks(train_df.coalesce(self._tasks), assign_bins)

    def _within_memory(self, trees: list[GrowingTree]) -> Iterator[list[GrowingTree]]:
        batch, cell_count = [], 0
        for tree in trees:
            batch.append(tree)
            cell_count += tree.cells
            if cell_count >= MAX_HISTOGRAM_CELLS or tree is trees[-1]:
                yield batch
                batch, cell_count = [], 0

    def _grow(
        self, blocks: DataFrame, updates: list[Update], trees: list[GrowingTree]
    ) -> None:
        """Compute gradient histograms in a single scan and grow each tree from its histogram."""
        compute_histograms = partial(
            histograms.sum_gradients,
            inputs=self._candidates.inputs,
            updates=updates,
            requests=[tree.request() for tree in trees],
        )
        histograms_df = blocks.mapInArrow(
            compute_histograms, histograms.HISTOGRAM_SCHEMA
        )
        if self._tasks > MAX_FETCHED_TASKS:
            histograms_df = histograms_df.repartition(
                min(len(trees), MAX_FETCHED_TASKS), "tree"
            ).mapInArrow(histograms.merge_histograms, histograms.HISTOGRAM_SCHEMA)
        tree_histograms = histograms.add_up(
            histograms.read_histograms(histograms_df.toArrow().to_batches())
        )
        for i, tree in enumerate(trees):
            tree.grow(tree_histograms[i])


class _ModelState:
    """Tracks the finished and in-progress trees of one model."""

    def __init__(
        self, number: int, settings: BoostingSettings, candidates: Candidates, seed: int
    ):
        self.trees: list[Tree] = []
        self.unstarted = settings.n_estimators
        self._growing: list[GrowingTree] = []
        self._seed = seed
        self._new_tree = partial(GrowingTree, number, settings, candidates)

    def start_tree(self) -> list[GrowingTree]:
        """Start the next tree, if any remain, and return all in-progress trees."""
        if self.unstarted:
            self.unstarted -= 1
            self._growing.append(self._new_tree([self._seed, self.unstarted]))
        return self._growing

    def finish_tree(self) -> list[GrowingTree]:
        """Finalize the oldest complete tree. Any others recompute leaf values in the next pass."""
        finished = [tree for tree in self._growing if tree.complete][:1]
        self._growing = [tree for tree in self._growing if tree not in finished]
        self.trees += [tree.export() for tree in finished]
        return finished


def _checkpoint_blocks(df: DataFrame, make_blocks: Callable) -> DataFrame:
    """Build, checkpoint and cache blocks. Passes read the checkpoint if an executor is lost."""
    return materialize(df.mapInArrow(make_blocks, histograms.BLOCK_SCHEMA)).persist()


def _compute_input_bins(examples: Examples) -> list[InputBins]:
    """Compute bins so that splits on raw inputs are equivalent to splits on encoded features.

    Scaling preserves order, so only its mean imputation of missing values matters. A split on a
    one-hot indicator is an equality test for one category level.
    """
    encoder = examples.encoder
    input_bins = []
    offset = 0
    edges = {}
    if encoder.means:
        num_bins = int(
            examples.rows.sparkSession.conf.get(
                NUMERIC_BINS_CONF, str(DEFAULT_NUMERIC_BINS)
            )
        )
        quantile_rows = exact_quantiles(
            examples.train, [], list(encoder.means), num_bins
        ).collect()
        edges = {
            row.column_name: sorted(set(row.quantiles or ())) for row in quantile_rows
        }
    for name in encoder.signature:
        if name in encoder.levels:
            input_bins.append(InputBins(name, offset, levels=encoder.levels[name]))
        else:
            input_bins.append(
                InputBins(name, offset, edges[name], encoder.means[name] or 0.0)
            )
        offset += input_bins[-1].size
    return input_bins
