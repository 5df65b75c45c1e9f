"""Test suffix array construction and line deduplication against brute-force suffix comparison."""

import random
from collections import Counter
from os.path import commonprefix

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, make_texts_df
from tests.support import assert_same_rows, make_df
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.suffix_array import find_longest_previous_factors, build_suffix_array


def test_suffix_array_and_longest_previous_factors_across_blocks(spark):
    rng = random.Random(5)
    sequences = [
        rng.choices([0, 1, 7], [6, 3, 1], k=rng.randint(1, 16)) for _ in range(30)
    ]
    sequences += [
        [0] * 16,
        sequences[3],
        sequences[4][2:] + [9],
        [0, 1] * 8,
        [0] * 15 + [1],
        [8],
    ]
    rows = [
        (100 * i, 100 * i + offset, len(sequence), symbol)
        for i, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    suffixes = sorted(
        (sequences[start // 100][position - start :], position)
        for start, position, _, _ in rows
    )

    suffix_array = build_suffix_array(
        make_df(spark, rows, "sequence long, position long, length long, symbol long")
    )
    assert suffix_array.orderBy("index").select(
        "index", "position", "lcp"
    ).collect() == [
        (
            index,
            position,
            len(commonprefix([suffix, suffixes[index - 1][0]])) if index else 0,
        )
        for index, (suffix, position) in enumerate(suffixes)
    ]
    expected_lpf = {
        position: max(
            (
                len(commonprefix([suffix, other]))
                for other, start in suffixes
                if start < position
            ),
            default=0,
        )
        for suffix, position in suffixes
    }
    assert sorted(
        find_longest_previous_factors(suffix_array, block_rows=7).collect()
    ) == sorted(item for item in expected_lpf.items() if item[1])


def reference_line_dedup(
    rows: list[tuple], min_run_chars: int
) -> dict[int, str | None]:
    doc_freq = Counter()
    for _, text in set(rows):
        doc_freq.update({line.strip(" \t\r") for line in (text or "").split("\n")})

    def count_repeated_chars(line: str) -> int:
        return len(line) * (
            max(doc_freq[line] - 1, 1) if any(map(str.isalnum, line)) else 1
        )

    occurrences_by_line, cleaned = {}, {}
    for doc_id, text in sorted(set(rows)):
        lines = (text or "").split("\n")
        nonblank_lines = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        contents, removed = [content for _, content in nonblank_lines], set()
        for i, content in enumerate(contents):
            occurrences = occurrences_by_line.setdefault(content, [])
            run = max(
                (
                    commonprefix([contents[i:], other[start:]])
                    for other, start in occurrences
                ),
                key=len,
                default=[],
            )
            if sum(map(count_repeated_chars, run)) >= min_run_chars:
                removed.update(
                    range(nonblank_lines[i][0], nonblank_lines[i + len(run) - 1][0] + 1)
                )
            occurrences.append((contents, i))
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        cleaned[doc_id] = text and deduped_text, len(removed)
    return cleaned


def test_removes_later_duplicates_of_runs_meeting_min_length(spark, many_partitions):
    rng = random.Random(6)
    line_pool = [
        "}",
        "short",
        "  short\r",
        "",
        " ",
        "medium line",
        "a line that is long enough alone",
    ]
    texts = [
        "\n".join(rng.choices([*line_pool, random_text(rng, 9)], k=rng.randint(1, 8)))
        for _ in range(80)
    ]
    long_text = "\n".join([*(f"line {i}" for i in range(20_000)), texts[1]])
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *texts, texts[0], "again\n" * 8, long_text])
    )
    rows += rows[8:12]
    cleaned = reference_line_dedup(rows, 16) | {None: (line_pool[-1], 0)}

    rows.append((None, line_pool[-1]))
    docs = make_texts_df(spark, rng.sample(rows, len(rows)), "removed_runs", "text_key")
    columns = "doc_id", "text", "removed_lines", "text_key"
    expected = [
        dict(zip(columns, (doc_id, *cleaned[doc_id], "junk"))) for doc_id, _ in rows
    ]
    assert_same_rows(
        remove_repeated_lines(docs, 16).drop("extra", "removed_runs"), expected
    )
    assert cleaned[87] == ("again\n", 7)


def test_removes_short_boilerplate_but_keeps_rare_and_trivial_duplicates(spark):
    # The footer and phrases are synthetic.
    footer = "Sign up for our weekly letter."
    rows = [
        (doc_id, f"top {doc_id}\n{footer}\nmiddle {doc_id}\n}}\nend {doc_id}")
        for doc_id in range(300)
    ]
    expected = [
        rows[0],
        *(
            (doc_id, f"top {doc_id}\nmiddle {doc_id}\n}}\nend {doc_id}")
            for doc_id in range(1, 300)
        ),
    ]
    rare_rows = [(300, "Thank you.\none"), *[(301, "two\nThank you.")] * 9]
    rare_rows.append((302, "\n".join(f"question {i}\nYes." for i in range(30))))
    cleaned = remove_repeated_lines(make_texts_df(spark, rows + rare_rows)).select(
        "doc_id", "text"
    )
    assert len(footer) == 30 and sorted(cleaned.collect()) == expected + rare_rows


def test_keeps_shared_line_once_across_texts_with_same_doc_id(spark):
    docs = make_texts_df(spark, [(1, "a common line\none"), (1, "a common line\ntwo")])
    assert sorted(
        row.removed_runs for row in remove_repeated_lines(docs, 5).collect()
    ) == [[], [(0, 0)]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_texts_df(spark, [])).isEmpty()
