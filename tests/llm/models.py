"""Brute-force reference implementations of the operators, over `(doc_id, text)` rows."""

import re
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby, pairwise, product


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def positions_to_spans(positions):
    """Merge a set of positions into maximal contiguous spans."""
    groups = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [{"start": run[0][1], "end": run[-1][1] + 1} for run in groups]


def sorted_distinct_docs(rows):
    distinct = {(doc_id, text or "") for doc_id, text in rows if doc_id is not None}
    return sorted(distinct, key=lambda row: (row[0], sha256(row[1].encode()).digest()))


def smallest_reachable(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def line_dedup(rows, window=3):
    seen, removed_by_doc = set(), {}
    for doc_id, text in sorted_distinct_docs(rows):
        lines = text.split("\n")
        for start in range(len(lines) - window + 1):
            content = tuple(lines[start : start + window])
            if content in seen and "".join(content).encode().strip():
                removed_by_doc.setdefault((doc_id, text), set()).update(
                    range(start, start + window)
                )
            seen.add(content)
    for doc_id, text in rows:
        removed, lines = removed_by_doc.get((doc_id, text), set()), (
            text.split("\n") if text else []
        )
        deduped_text = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        yield {
            "doc_id": doc_id,
            "text": deduped_text,
            "spans": positions_to_spans(removed),
            "n_lines": len(lines),
            "n_removed": len(removed),
        }


def near_dedup(rows, shingle_size, threshold):
    def get_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    min_jaccard = Fraction(str(threshold))
    shingle_sets = [
        (doc_id, shingles)
        for doc_id, text in sorted_distinct_docs(rows)
        if (shingles := get_shingles(text))
    ]
    roots = smallest_reachable(
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if len(x & y) >= min_jaccard * len(x | y)
    )
    for doc_id, text in rows:
        root = roots.get(doc_id, doc_id)
        yield {
            "doc_id": doc_id,
            "n_shingles": len(get_shingles(text)),
            "component_id": root,
            "kept": root == doc_id,
        }


def contamination(rows, benchmark_items, ngram_size=10):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = {}
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        counts = {
            "n_words": len(words),
            "n_hit": len(matched_positions),
            "contaminated": bool(matched_positions),
        }
        yield {
            "doc_id": doc_id,
            "spans": positions_to_spans(matched_positions),
            "item_ids": sorted(matched_ids),
            **counts,
        }


def substring_dedup(rows, min_length):
    first_doc_ids, removed_by_doc = {}, {}
    for doc_id, text in sorted_distinct_docs(rows):
        data = text.encode()
        for start in range(len(data) - min_length + 1):
            if (
                first_doc_ids.setdefault(data[start : start + min_length], doc_id)
                < doc_id
            ):
                removed_by_doc.setdefault((doc_id, text), set()).update(
                    range(start, start + min_length)
                )
    for doc_id, text in rows:
        data, removed = (text or "").encode(), removed_by_doc.get((doc_id, text), set())
        deduped_bytes = bytes(
            byte for index, byte in enumerate(data) if index not in removed
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": positions_to_spans(removed),
            "kept": deduped_bytes,
            "n_removed": len(removed),
        }


def top_k(queries, vectors, k):
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(map(int.__mul__, query, vec))
            for vec_id, vec in vectors.items()
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda candidate: (-scores[candidate], candidate))[:k], 1
        ):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": scores[vec_id],
            }


def min_cost_edits(turns):
    """Return the cost, audit trail and result of the cheapest repair of `(role, text, fault)` turns.

    Uses dynamic programming, keeping the best valid candidate for each final role.
    """

    def prune_candidates(candidates):
        best_by_last_role = {}
        for candidate in sorted(candidates):
            initials = "".join((role or "?")[0] for role, _ in candidate[2])
            if re.fullmatch("s?(ua)*u?", initials):
                best_by_last_role.setdefault(initials[-1:], candidate)
        return list(best_by_last_role.values())

    def expand_inserts(candidates):
        for (cost, audit, repaired), count in product(candidates, range(3)):
            for roles in product(("user", "assistant"), repeat=count):
                yield cost + 5 * count, audit + "I" * count, [
                    *repaired,
                    *((role, "") for role in roles),
                ]

    def expand_edits(candidate, role, text, fault):
        (cost, audit, repaired), penalty = candidate, 5 * (fault == "truncated")
        yield cost + 2, audit + "D", repaired
        if fault in (None, "truncated"):
            yield cost + penalty, audit + "K", [*repaired, (role or "", text)]
            yield from (
                (cost + penalty + 1, audit + "R", [*repaired, (new_role, text)])
                for new_role in ("user", "assistant")
            )

    candidates = [(0, "", [])]
    for turn in turns:
        candidates = prune_candidates(
            edited
            for candidate in expand_inserts(candidates)
            for edited in expand_edits(candidate, *turn)
        )
    return min(
        candidate
        for candidate in expand_inserts(candidates)
        if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in candidate[2]))
    )


def conversation_repair(rows, expected_ids=()):
    """Yield a report for each conversation in `(conv_id, turn, role, text)` rows, including its `repaired` turns."""
    conversations = {
        conv_id: [] for conv_id in (*expected_ids, *(row[0] for row in rows))
    }
    for conv_id, *turn in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        conversations[conv_id].append(turn)
    for conv_id, turns in conversations.items():
        labeled_turns, seen = [], set()
        for _, role, text in turns:
            last_char = (text or "").rstrip(" \t\n\v\f\r")[-1:]
            faults = {
                "blank": not last_char,
                "duplicate": (role, text) in seen,
                "truncated": last_char not in ".!?",
            }
            labeled_turns.append((role, text, next(filter(faults.get, faults), None)))
            seen.add((role, text))
        turn_numbers, initials = {turn for turn, _, _ in turns} - {None}, [
            (role or " ")[0] for _, role, _ in turns
        ]
        cost, audit, repaired = min_cost_edits(labeled_turns)
        yield {
            "conv_id": conv_id,
            "gaps": (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            **{
                name: sum(fault == name for *_, fault in labeled_turns)
                for name in ("blank", "duplicate", "truncated")
            },
            "illegal": sum(
                a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
            ),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": sha256(
                "\n".join(map(":".join, repaired)).encode()
            ).hexdigest(),
            "repaired": repaired,
        }
