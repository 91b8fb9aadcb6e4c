"""Role repair against an exhaustive search, and conversations that span tasks."""

import random

from ledgerloom.llm.chat import NEXT, ROLES, START, Automaton, Costs, repaired_turns


def cheapest(roles, costs=Costs()):
    """Least cost over all target roles, merges and insertions, by plain recursion."""
    def best(i, last):
        if i == len(roles):
            return 0
        found = []
        for target in ROLES:
            price = 0 if target == roles[i] else costs.relabel if roles[i] in ROLES else costs.name_unknown
            if target in NEXT[last]:
                found.append(price + best(i + 1, target))
            elif target == last:
                found.append(price + costs.merge + best(i + 1, target))
            if target not in NEXT[last]:
                if any(target in NEXT[r] for r in NEXT[last] if r != "system"):
                    found.append(price + costs.insert + best(i + 1, target))
        return min(found, default=10**9)
    return best(0, START)


def test_costs_are_minimal():
    rng, automaton = random.Random(3), Automaton()
    for _ in range(300):
        roles = [rng.choice([*ROLES, None]) for _ in range(rng.randint(1, 6))]
        path = automaton.path(roles)
        assert sum(s.cost for s in path) == cheapest(roles), roles
        last = START
        for step in path:
            for role in step.inserted:
                assert role in NEXT[last]
                last = role
            assert step.role == last if step.action.endswith("merge") else step.role in NEXT[last]
            last = step.role


def test_long_conversation_over_many_tasks(spark):
    rng = random.Random(4)
    # Made-up turns; conversation 7 holds most rows, others are short.
    turns = [(7, i, rng.choice([*ROLES[1:], "tool", None]), f"t{i}") for i in range(900)]
    turns += [(c, i, rng.choice(ROLES), f"c{c}") for c in range(20, 60) for i in range(3)]
    df = spark.createDataFrame(turns + turns[:5], "conv_id long, turn long, role string, text string")
    out = repaired_turns(df).collect()
    assert len(out) == len(turns)
    automaton, by = Automaton(), {}
    for row in sorted(out, key=lambda r: (r.conv_id, r.turn)):
        by.setdefault(row.conv_id, []).append(row)
    prices = {"merge": 1, "insert": 3}
    for rows in by.values():
        roles = [r.role for r in rows]
        names = sum((2 if r.role in ROLES else 1) for r in rows if r.new_role != r.role)
        paid = names + sum(p for r in rows for a, p in prices.items() if a in r.action)
        assert paid == sum(s.cost for s in automaton.path(roles))
        text = "".join(r.rendered for r in rows)
        assert text.startswith(("<|system|>\n", "<|user|>\n"))


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, 0, "assistant", ""), (1, 0, "user", "hi"), (1, None, "user", "late")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = repaired_turns(df.withColumn("key", df.text))
    assert out.count() == 4
    assert {r.conv_id for r in out.collect()} == {None, 1}
    assert repaired_turns(df.limit(0)).count() == 0
