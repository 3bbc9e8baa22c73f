"""Test conversation repair against an exhaustive edit search. All turns are synthetic."""

import heapq
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

from pyspark.sql.functions import lit

from stopwise.llm.conversations import stitching
from stopwise.llm.conversations.repair import repair_conversations
from stopwise.llm.conversations.viterbi import EMPTY, EditCosts, Viterbi
from stopwise.sources.literals import create_literal_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("user", "assistant")


def find_min_cost_repair(rows):
    """Repair (role, text, fault) rows by best-first search; return the cost, audit and lines."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, initials, lines = heapq.heappop(queue)
        if not re.fullmatch("s?(ua)*u?", initials) or (pos, initials[-1:]) in visited:
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        transitions = [(5, "I", 0, role, "") for role in ROLES]
        for role, text, fault in rows[pos : pos + 1]:
            heapq.heappush(queue, (cost + 2, audit + "D", pos + 1, initials, lines))
            if fault in "t-":
                penalty = 5 * (fault == "t")
                transitions += [(penalty, "K", 1, role, text)]
                transitions += [
                    (penalty + 1, "R", 1, new_role, text) for new_role in ROLES
                ]
        for edit_cost, edit, step, role, text in transitions:
            next_output = initials + (role[:1] or " "), (*lines, f"{role}:{text}")
            heapq.heappush(
                queue, (cost + edit_cost, audit + edit, pos + step, *next_output)
            )


def brute_force_report(turns):
    conversations, reports = defaultdict(list), []
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    for conv_id, rows in conversations.items():
        turn_nos, classified, seen = (
            {turn for has_turn, turn, *_ in rows if has_turn},
            [],
            set(),
        )
        for *_, role, text in sorted(rows):
            stripped = text.strip(" \t\n\v\f\r")
            fault = (
                "d" if (role, text) in seen else "-" if stripped[-1:] in ".!?" else "t"
            )
            classified.append((role, text, fault if stripped else "b"))
            seen.add((role, text))
        n_gaps = max(turn_nos) - min(turn_nos) + 1 - len(turn_nos) if turn_nos else 0
        fault_counts = map(
            Counter(fault for *_, fault in classified).__getitem__, "bdt"
        )
        role_pairs = (
            prev[0][:1] + curr[0][:1] for prev, curr in zip(classified, classified[1:])
        )
        n_illegal = sum(pair not in ("su", "ua", "au") for pair in role_pairs)
        cost, audit, lines = find_min_cost_repair(classified)
        digest = sha256("\n".join(lines).encode()).hexdigest()
        reports.append((conv_id, n_gaps, *fault_counts, n_illegal, cost, audit, digest))
    return sorted(reports)


def make_dirty_turns():
    rng, turns = random.Random(5), []
    roles = [*ROLES * 6, "system", "system", "tool", "usr", "User", "", None]
    for conv_id, size in enumerate([*range(1, 13)] * 6 + [150]):
        for i in range(size):
            texts = [
                f"Line {i}{suffix}"
                for suffix in (".", "!\n", "? \t", "。", "", ".\xa0")
            ]
            text = rng.choice([*texts[:3] * 3, *texts, "Same.", "", " \r\x0b", None])
            turn = rng.choice([2 * i] * 8 + [4, None])
            turns += [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [2]
            )
    turns += [(-1, turn, "user", f"Only the user {turn}.") for turn in range(61)]
    turns += [
        (-2, 0, "user", "Hello?"),
        *[(-2, 1, "user", "Again.")] * 90,
        (-2, 2, "user", "Bye."),
    ]
    return [
        *turns,
        (-3, None, "user", "Long. " * 200_000),
        (None, 0, "user", "Nobody's."),
    ]


def repaired(spark, turns, **options):
    conflicting_cols = dict.fromkeys(
        ["rows", "count", "n_rows", "cost", "first", "place"], lit("x")
    )
    return repair_conversations(
        create_literal_df(spark, TURN_SCHEMA, turns).withColumns(conflicting_cols),
        **options,
    )


def test_viterbi_finds_min_cost_repair_with_lexicographic_tie_break():
    viterbi = Viterbi(EditCosts())
    symbols = ["s-", "u-", "a-", "x-", "st", "ut", "at", "ub"]
    for rows in (rows for size in range(5) for rows in product(symbols, repeat=size)):
        edits = viterbi.trace(rows, EMPTY, viterbi.at_end, is_last=True)
        actual = sum(edit.cost for edit in edits), "".join(
            edit.initial for edit in edits
        )
        assert (
            actual
            == find_min_cost_repair([(role, "", fault) for role, fault in rows])[:2]
        )


def test_rerun_stops_early_when_costs_converge_with_previous_run():
    viterbi = Viterbi(EditCosts())
    new_costs = (2, 2, 0, 2)
    assert (
        viterbi.costs_at_start([None, *["u-", "a-"] * 5], new_costs, viterbi.at_end)
        is None
    )
    assert viterbi.costs_at_start(["ub"] * 10, new_costs, viterbi.at_end) == new_costs


def test_unchunked_repair_matches_brute_force(spark):
    actual = repaired(spark, make_dirty_turns()).report().collect()
    assert sorted(actual) == brute_force_report(make_dirty_turns())


def test_chunked_repair_matches_brute_force_in_few_passes(
    spark, as_if_large, monkeypatch
):
    passes, original_store = [], stitching.store

    def store_spy(df, purpose, like):
        passes.append(purpose)
        return original_store(df, purpose, like)

    monkeypatch.setattr(stitching, "store", store_spy)
    repair = repaired(spark, make_dirty_turns(), chunk_rows=3)
    expected = brute_force_report(make_dirty_turns())
    lines = defaultdict(list)
    assert sorted(repair.report().collect()) == expected
    assert 4 <= len(passes) <= 6
    for row in repair.turns().orderBy("chunk_no", "position").collect():
        lines[row.conv_id].append(f"{row.role}:{row.text}")
    for conv_id, *_, digest in expected:
        assert sha256("\n".join(lines[conv_id]).encode()).hexdigest() == digest


def test_inserts_missing_turns_when_insert_cost_is_low(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Yes."),
        (1, 3, "user", "Why?"),
    ]
    repair = repaired(spark, turns, prices=EditCosts(rerole=9, delete=9, insert=1))
    assert [row[3:] for row in sorted(repair.turns().collect())] == [
        (0, "K", "system", "Be brief."),
        (None, "I", "user", ""),
        (2, "K", "assistant", "Yes."),
        (3, "K", "user", "Why?"),
        (None, "I", "assistant", ""),
    ]
    assert repair.report().first()[:8] == (1, 1, 0, 0, 0, 1, 2, "KIKKI")


def test_empty_input_returns_no_conversations(spark):
    repair = repaired(spark, [])
    assert repair.report().collect() == repair.turns().collect() == []
