"""Token budgets are allocated hierarchically by weight and filled by seeded per-epoch sampling."""

import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from loadloom.llm.corpus import row_key
from loadloom.llm.mixing import (
    MixtureConfig,
    drop_unused,
    compute_leaf_budgets,
    mix_sources,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import physical_plan, collect_tuples

RECIPE = MixtureConfig(
    domains={"novels": "books"},
    default_domain="web",
    source_weights={"forum": 3, "spam": 0},
    tokens=800,
    max_epochs=2,
)
# Number of ten-token documents per (language, source).
SUPPLY = {
    ("en", "crawl"): 100,
    ("en", "forum"): 3,
    ("en", "spam"): 5,
    ("de", "crawl"): 14,
    ("en", "novels"): 50,
}


@pytest.fixture(scope="module")
def corpus(spark):
    leaves = [leaf for leaf, count in SUPPLY.items() for _ in range(count)]
    return documents(
        spark, [(n, f"w{n} " * 10, *leaf) for n, leaf in enumerate(leaves)]
    )


@pytest.mark.parametrize(
    ("tokens", "novels", "german", "crawl", "forum"),
    [
        (160, 80, 40, 10, 30),
        (800, 400, 200, 140, 60),
        (1600, 800, 280, 460, 60),
        (3000, 1000, 280, 1660, 60),
        (9999, 1000, 280, 2000, 60),
        (163, 82, 41, 10, 30),
    ],
    ids=[
        "no shortage",
        "to sibling",
        "to language",
        "to domain",
        "all there is",
        "remainders",
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    corpus, tokens, novels, german, crawl, forum
):
    budgets_df = compute_leaf_budgets(corpus, replace(RECIPE, tokens=tokens))
    assert collect_tuples(budgets_df, "domain", "lang", "source", "budget") == [
        ("books", "en", "novels", novels),
        ("web", "de", "crawl", german),
        ("web", "en", "crawl", crawl),
        ("web", "en", "forum", forum),
        ("web", "en", "spam", 0),
    ]


def test_leaves_use_full_epochs_then_a_seeded_sample(corpus):
    columns = "lang", "source", "epoch", "doc_id"
    mixed_df = mix_sources(corpus, RECIPE)
    samples = collect_tuples(mixed_df, *columns)
    assert len(set(samples)) == len(samples)
    assert Counter(sample[:3] for sample in samples) == {
        ("en", "novels", 0): 40,
        ("de", "crawl", 0): 14,
        ("de", "crawl", 1): 6,
        ("en", "crawl", 0): 14,
        ("en", "forum", 0): 3,
        ("en", "forum", 1): 3,
    }
    assert "Python" not in physical_plan(mixed_df)
    larger_df = mix_sources(corpus.repartition(5), replace(RECIPE, tokens=900))
    assert set(samples) < set(collect_tuples(larger_df, *columns))
    assert (
        collect_tuples(mix_sources(corpus, replace(RECIPE, seed=1)), *columns)
        != samples
    )


def reference_budgets(available_tokens, config, budget, path=()):
    """Recursively split a budget by weight, redistributing whatever exceeds a child's capacity."""
    if len(path) == 3:
        return {path: budget}
    weights = [
        {name: Fraction(w) for name, w in level.items()} for level in config.weights
    ]
    capacity = Counter()
    for leaf, token_count in available_tokens.items():
        if leaf[: len(path)] == path and all(
            w.get(name, 1) for w, name in zip(weights, leaf)
        ):
            capacity[leaf[len(path)]] += token_count * config.max_epochs
    pending_weights, shares = {
        name: weights[len(path)].get(name, Fraction(1)) for name in capacity
    }, {}
    while pending_weights:
        scale = (budget - sum(shares.values())) / sum(pending_weights.values())
        capped = {
            name: capacity[name]
            for name, w in pending_weights.items()
            if scale * w >= capacity[name]
        }
        shares |= capped or {name: scale * w for name, w in pending_weights.items()}
        pending_weights = {
            name: w for name, w in pending_weights.items() if name not in shares
        }
    by_remainder = sorted(shares, key=lambda name: (-(shares[name] % 1), name))
    rounded_up = by_remainder[: int(sum(share % 1 for share in shares.values()))]
    child_budgets = [
        reference_budgets(
            available_tokens, config, int(share) + (name in rounded_up), (*path, name)
        )
        for name, share in shares.items()
    ]
    return {
        leaf: tokens for budgets in child_budgets for leaf, tokens in budgets.items()
    }


@pytest.mark.parametrize(("seed", "tokens"), [(1, 1500), (2, 7000)])
def test_mixture_matches_reference_on_random_tree(cramped, seed, tokens):
    rng = random.Random(seed)
    domains = {f"s{n}": rng.choice("ABC") for n in range(7)}
    names = "ABC", ["de", "en", "fr"], list(domains)
    weights = [{name: rng.uniform(0.1, 5) for name in level} for level in names]
    weights[2]["s3"] = 0
    config = MixtureConfig(domains, *weights, tokens=tokens, max_epochs=3, seed=seed)
    rows = [
        (
            n,
            "w " * rng.randrange(1, 25),
            rng.choice(names[1]),
            f"s{int(rng.triangular(0, 7, 0))}",
        )
        for n in range(300)
    ]
    docs_df = documents(cramped, rows)
    available_tokens = Counter()
    expected = []
    for _, text, lang, source in rows:
        available_tokens[domains[source], lang, source] += len(text.split())
    key = row_key("text", "lang", "source")
    hash_cols = [
        F.xxhash64(F.lit(seed), F.lit(epoch), key).alias(f"e{epoch}")
        for epoch in range(3)
    ]
    sort_keys = collect_tuples(docs_df.select("doc_id", *hash_cols))

    for leaf, remaining in reference_budgets(available_tokens, config, tokens).items():
        for epoch in range(3):
            for doc_id, text, *lang_source in sorted(
                rows, key=lambda row: sort_keys[row[0]][1 + epoch]
            ):
                if tuple(lang_source) == leaf[1:] and remaining > 0:
                    expected.append((doc_id, epoch))
                    remaining -= len(text.split())

    assert collect_tuples(mix_sources(docs_df, config), "doc_id", "epoch") == sorted(
        expected
    )
    assert collect_tuples(drop_unused(docs_df, config), "doc_id") == sorted(
        {(n,) for n, _ in expected}
    )


def test_full_budget_keeps_all_edge_case_rows(cramped):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "long " * 50_000, "en", None),
        (2, None, "xx", "wordless"),
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(documents(cramped, rows), "epoch", "domain"),
        MixtureConfig(),
    )
    actual = collect_tuples(mixed_df, "doc_id", "domain", "epoch", "path")
    assert Counter(actual) == Counter(
        (row[0], "other", 0, "extra") for row in rows[:-1]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(mix_sources(documents(spark, []), RECIPE)) == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(language_weights={"en": -1})
