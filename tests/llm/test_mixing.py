from collections import Counter, defaultdict

import numpy as np
import pytest

from curbline.llm.kernels.cube import CubeSampler
from curbline.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from curbline.llm.queries import balanced_mix
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import to_sorted_rows, read_table_rows


def reference_mixture_targets(sizes, weight_cycle=(5, 2, 1)):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[index % len(weight_cycle)]
        for index, name in enumerate(names)
    }
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def test_flight_phase_preserves_row_and_size_totals():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.lognormal(5, 1.2, 5000).astype(int))[::-1]
    row_counts = rng.integers(1, 4, 5000)
    probabilities = rng.random(5000)
    sampler = CubeSampler(probabilities, sizes, row_counts, rng)
    sampler.thin(2)
    assert np.count_nonzero(sampler.chance % 1) <= 2
    assert sampler.chance @ row_counts == pytest.approx(probabilities @ row_counts)
    assert sampler.chance @ (row_counts * sizes) == pytest.approx(
        probabilities @ (row_counts * sizes)
    )


def test_sampling_preserves_inclusion_probabilities():
    sizes = np.arange(60, 0, -1) ** 2
    probabilities = np.linspace(0.05, 0.95, 60)
    samples = []
    for seed in range(400):
        sampler = CubeSampler(
            probabilities, sizes, np.ones(60), np.random.default_rng(seed)
        )
        sampler.thin(20)
        sampler.land()
        samples.append(sampler.chance)
    assert set(np.unique(samples)) == {0, 1}
    assert np.abs(np.mean(samples, axis=0) - probabilities).max() < 0.1


def test_equal_sized_units_round_to_nearest_sample_size():
    sampler = CubeSampler(
        np.full(1001, 0.3), np.full(1001, 7), np.ones(1001), np.random.default_rng(0)
    )
    sampler.thin(96)
    sampler.land()
    assert sampler.chance.sum() == 300


def test_skewed_source_split_across_groups_meets_targets_deterministically(spark):
    sizes = np.random.default_rng(1).integers(1, 60, 3000).tolist()
    rows = [
        (i, "w " * size, "hot" if i % 4 else ("rare", "unwanted")[i % 8 > 0])
        for i, size in enumerate(sizes)
    ]
    weight_fn = named_weights({"hot": 2, "rare": 1})
    plan = to_sorted_rows(
        plan_mix(documents(spark, rows), weight_fn, budget=0.8, group_units=400)
    )
    for source, share in (("hot", 2 / 3), ("rare", 1 / 3), ("unwanted", 0)):
        _, size, source_size, target, sampled, copies = np.array(
            [row for row in plan if rows[row[0]][2] == source]
        ).T
        rate = target[0] / source_size[0]
        assert target[0] == pytest.approx(0.8 * share * sum(sizes))
        assert abs(sampled.sum() - target[0]) <= size.max() / 2
        assert abs(copies.sum() - rate * len(size)) < 2
        assert set(copies) <= {np.floor(rate), np.ceil(rate)}
    assert (
        to_sorted_rows(
            plan_mix(
                documents(spark, rows[::-1], 5), weight_fn, budget=0.8, group_units=400
            )
        )
        == plan
    )


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (20, None, "wordless")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_mixture_targets(sizes)
    docs = with_clashing_columns(documents(spark, rows))
    plan = plan_mix(docs, cyclic_weights((5, 2, 1))).collect()
    assert Counter(
        (row.doc_id, row.size, row.source_size, round(row.target, 3)) for row in plan
    ) == Counter(
        (doc_id, len(split_words(text)), sizes[source], round(targets[source], 3))
        for doc_id, text, source in rows
    )
    mixed = mix_sources(docs, cyclic_weights((5, 2, 1)))
    assert mixed.columns == docs.columns
    assert Counter(
        (row.doc_id, len(split_words(row.text)), row.copies) for row in mixed.collect()
    ) == Counter(
        (row.doc_id, row.size, "own copies") for row in plan for _ in range(row.copies)
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), cyclic_weights([1])).collect() == []


@pytest.mark.parametrize("weights", [[], [0, 0], [2, -1], [1, np.nan], [np.inf]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights"):
        cyclic_weights(weights)
    with pytest.raises(ValueError, match="Weights"):
        named_weights(dict(zip("ab", weights)))


@pytest.mark.parametrize(
    "setting", [{"budget": -1}, {"budget": np.nan}, {"max_repeats": 0}]
)
def test_rejects_invalid_budget_or_max_repeats(spark, setting):
    with pytest.raises(ValueError, match="budget"):
        plan_mix(documents(spark, []), cyclic_weights([1]), **setting)


def test_balanced_mix_meets_source_targets(spark, supplied):
    docs = {doc["doc_id"]: doc for doc in read_table_rows(supplied, "documents")}
    by_source = defaultdict(list)
    for row in balanced_mix(spark, supplied).collect():
        doc = docs.pop(row.doc_id)
        assert row.size == len(split_words(doc["text"])) and row.taken <= 3 * row.size
        by_source[doc["source"]].append(row)
    assert not docs
    for source, target in reference_mixture_targets(
        {name: sum(r.size for r in rows) for name, rows in by_source.items()}
    ).items():
        assert [row.target for row in by_source[source]] == pytest.approx(
            [target] * len(by_source[source])
        )
        assert sum(row.taken for row in by_source[source]) == pytest.approx(
            target, rel=0.03
        )
