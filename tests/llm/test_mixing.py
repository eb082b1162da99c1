import random

from staylake.llm.mixing import allocate, mix_sources

SCHEMA = "doc_id long, text string, domain string, lang string, source string, copies string"


def expected_shares(leaves, weights, budget, epochs):
    """Fill children by weight until the budget is spent, level by level."""
    def fill(node_leaves, depth, budget, out):
        if depth == 3:
            out[node_leaves[0][0]] = budget
            return
        groups = {}
        for leaf in node_leaves:
            groups.setdefault(leaf[0][depth], []).append(leaf)
        names = ["domain", "lang", "source"]
        weight = {g: weights.get(names[depth], {}).get(g, 1.0) for g in groups}
        capacity = {g: epochs * sum(t for _, t in of) for g, of in groups.items()}
        share, open_groups, left = dict.fromkeys(groups, 0.0), set(groups), budget
        while open_groups and left > 1e-9:
            level = left / sum(weight[g] for g in open_groups)
            full = {g for g in open_groups if capacity[g] - share[g] <= level * weight[g]}
            for g in full or open_groups:
                give = capacity[g] - share[g] if full else level * weight[g]
                share[g] += give
                left -= give
            open_groups -= full or open_groups
        for g, of in groups.items():
            fill(of, depth + 1, share[g], out)
    out = {}
    fill(leaves, 0, min(budget, epochs * sum(t for _, t in leaves)), out)
    return out


def test_shortages_go_to_siblings_first(spark):
    weights = {"domain": {"a": 3}, "lang": {"en": 4}}
    leaves = [(("a", "en", "s1"), 10), (("a", "en", "s2"), 500), (("a", "de", "s1"), 90), (("b", "en", "s3"), 40),
              (("b", None, "s4"), 400), (("b", "fr", None), 7), (("c", "en", "s5"), 0)]
    table = spark.createDataFrame([(*k, t) for k, t in leaves], "domain string, lang string, source string, tokens long")
    for budget in (50.0, 400.0, 900.0, 5000.0):
        got = {(r.domain, r.lang, r.source): r.share
               for r in allocate(table, ["domain", "lang", "source"], weights, budget, 2).collect()}
        want = expected_shares(leaves, weights, budget, 2)
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-6 for k in want), (budget, got, want)


def test_selection_fills_each_share(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(1, 30), "web", "en", "big" if i % 3 else "small", "x") for i in range(600)]
    rows += [(1000, None, None, None, None, None), (1001, "", "web", "en", "big", None)] + rows[:2]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = {"source": {"small": 9}}
    got = mix_sources(docs, budget_share=0.7, max_epochs=2, weights=weights).collect()
    tokens = {s: sum(len((r[1] or "").split()) for r in rows if r[4] == s) for s in ("big", "small")}
    budget = 0.7 * sum(tokens.values())
    small = min(2 * tokens["small"], 0.9 * budget)
    used = {s: sum(r.n_tokens * r.copies for r in got if r.source == s) for s in ("big", "small")}
    assert small - 60 <= used["small"] <= small + 1e-6
    assert budget - small - 60 <= used["big"] <= budget - small + 1e-6
    again = mix_sources(docs, budget_share=0.7, max_epochs=2, weights=weights).collect()
    assert sorted(got, key=str) == sorted(again, key=str)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
