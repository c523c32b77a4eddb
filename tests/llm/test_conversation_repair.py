"""Test grammar compression and conversation repair against exhaustive and turn-by-turn searches on synthetic chats."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.execution import create_local_df, stage
from tableferry.llm import queries, transfers
from tableferry.llm.conversation_repair import (
    build_repair_report,
    repair_segments,
    explode_repaired_turns,
)
from tableferry.llm.grammar import build_re_pair_grammar
from tests.llm import models
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows, collect_dicts, read_rows

ROLES = ["tool", "system", "user", "assistant"]
FAULTS = [None, "truncated", "blank"]
SYMBOLS = st.sampled_from([2, 3, 2, 3, *range(transfers.END)])
SEQUENCES = st.lists(st.lists(SYMBOLS, max_size=30), min_size=1, max_size=6)


def symbols_to_turns(symbols):
    return [
        (ROLES[symbol % 4], str(pos), FAULTS[symbol // 4])
        for pos, symbol in enumerate(symbols)
    ]


def as_run(symbols):
    return transfers.Run(bytes([*symbols, transfers.END]))


def make_turns_df(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_clashing_columns(df.repartition(3))


def expected_report(rows, expected_ids=()):
    reports = list(models.conversation_repair(rows, expected_ids))
    return {report["conv_id"]: report.pop("repaired") for report in reports}, reports


@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), max_size=6))
def test_grammar_expands_to_input_sequences(sequences):
    grammar = build_re_pair_grammar(sequences, 3)
    expansions = {terminal: [terminal] for terminal in range(3)}
    for level in grammar.levels():
        expansions |= {
            symbol: sum((expansions[child] for child in grammar.rules[symbol - 3]), [])
            for symbol in level
        }
    assert [expansions[root] for root in grammar.roots] == sequences


def test_grammar_reuses_rules_within_and_across_sequences():
    grammar = build_re_pair_grammar([[2, 3] * 4096, [1, *[2, 3] * 4096]], 4)
    assert grammar.rules[0] == (2, 3) and len(grammar.rules) == 14


def test_short_conversation_repairs_match_exhaustive_search():
    inserts = [
        (5 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]

    def get_edit_options(role, _, fault):
        penalty = 5 * (fault == "truncated")
        keep_options = (
            [(penalty, "K", role[0]), (penalty + 1, "R", "u"), (penalty + 1, "R", "a")]
            if fault != "blank"
            else []
        )
        return [inserts, [(2, "D", ""), *keep_options]]

    sequences = [
        symbols for length in range(3) for symbols in product(range(9), repeat=length)
    ]
    for symbols, repair in zip(
        sequences, transfers.repair_runs(list(map(as_run, sequences))), strict=True
    ):
        choices = [
            options
            for turn in symbols_to_turns(symbols)
            for options in get_edit_options(*turn)
        ]
        edit_scripts = (
            zip(*steps, strict=True) for steps in product(*choices, inserts)
        )
        valid_scripts = (
            (costs, audit)
            for costs, audit, output_roles in edit_scripts
            if re.fullmatch("(s?(ua)+)?", "".join(output_roles))
        )
        assert repair[:2] == min(
            (sum(costs), "".join(audit)) for costs, audit in valid_scripts
        )


@settings(deadline=None)
@given(SEQUENCES)
def test_shared_grammar_repairs_match_turn_by_turn_search(sequences):
    for symbols, repair in zip(
        sequences, transfers.repair_runs(list(map(as_run, sequences))), strict=True
    ):
        turns = symbols_to_turns(symbols)
        repaired_turns = [
            (role, "") if pos is None else (role or turns[pos][0], str(pos))
            for pos, role in repair.turns
        ]
        assert (repair.cost, repair.audit, repaired_turns) == models.min_cost_edits(
            turns
        )


@settings(deadline=None)
@given(SEQUENCES)
def test_segment_repairs_with_boundary_states_match_full_repair(segments):
    full_run = as_run(sum(segments, []))
    segments = [bytes(segment) for segment in (*segments, [transfers.END]) if segment]
    states = transfers.chain_states(
        transfers.transfer_matrices(segments), transfers.CLOSED, transfers.CLOSED
    )
    repairs = transfers.repair_runs(
        [
            transfers.Run(segment, *boundary_states)
            for segment, boundary_states in zip(segments, states, strict=True)
        ]
    )
    assert (
        "".join(repair.audit for repair in repairs)
        == transfers.repair_runs([full_run])[0].audit
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"segment_bytes": 8000, "fan_in": 8}],
    ids=["whole", "cut into a tree"],
)
def test_handles_edge_case_rows_and_skewed_conversation_sizes(spark, sizes):
    rng = random.Random(0)
    roles = [*ROLES, *ROLES[2:] * 3, None, "", "User", "usher"]
    texts = [
        *EDGE_CASE_TEXTS,
        "Done. \n",
        "Sure?",
        "漢字!",
        "nul\0",
        *(f"Turn {n}." for n in range(60)),
    ]
    conv_ids = [*[7] * 300, *[None] * 20, *rng.choices(range(100, 250), k=600)]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 40)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in conv_ids
    ]
    rows += [
        *rows[::9],
        *[(8, 1, "user", "Again.")] * 30,
        (9, None, None, None),
        (10, 0, "user", "long " * 50_000),
    ]
    segments_df = stage(repair_segments(make_turns_df(spark, rows), **sizes))
    expected_turns, reports = expected_report(rows, [-1])
    assert_same_rows(
        build_repair_report(
            segments_df, create_local_df(spark, [(-1,), (-1,), (7,)], "conv_id bigint")
        ),
        reports,
    )

    actual_turns = {conv_id: [] for conv_id in expected_turns}
    for turn in collect_dicts(
        explode_repaired_turns(segments_df).orderBy("segment", "place")
    ):
        actual_turns[turn["conv_id"]].append((turn["role"], turn["text"]))
    assert actual_turns == expected_turns
    assert (segments_df.where("conv_id = 7").count() > 40) == bool(sizes)


def test_handles_empty_input_and_gap_count_overflow(spark):
    assert build_repair_report(repair_segments(make_turns_df(spark, []))).isEmpty()
    overflow_df = make_turns_df(
        spark, [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")]
    )
    assert collect_dicts(
        build_repair_report(repair_segments(overflow_df)).select("gaps", "audit")
    ) == [{"gaps": None, "audit": "KK"}]


def test_query_matches_reference(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    assert_same_rows(
        queries.conversation_repair(spark, sample_dir), expected_report(rows)[1]
    )
