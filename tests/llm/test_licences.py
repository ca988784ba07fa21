import random
import re
import textwrap
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest

from fairweather.llm.licence_templates import STANDARD_TEXTS, standard_templates
from fairweather.llm.licences import scan_licences
from fairweather.llm.queries import document_licences
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, physical_plan, collect_rows

RESERVED = "LicenseRef-all-rights-reserved"


def words_of(text: str) -> list[str]:
    return re.findall(
        r"[^\W_]+(?:(?<=\d)\.\d+)*", re.sub(r"(?<=\d)\.0(?!\d)", "", text.lower())
    )


def brute_force(
    rows: list[tuple], templates: list[tuple], min_dice: float
) -> list[tuple]:
    """Match every span of clauses against every template, assuming no text negates a licence or changes its version."""
    template_sizes = [len(words_of(text)) - 1 for _, text in templates]
    inverted_index = defaultdict(list)
    results = []
    for template_id, (_, text) in enumerate(templates):
        for bigram, count in Counter(pairwise(words_of(text))).items():
            inverted_index[bigram].append((template_id, count))

    def find_matches(words: list[str], start: int, clause_ends: set[int]):
        """Yield matching spans from ``start``, stopping once unknown bigrams rule out even the longest template."""
        seen = Counter()
        overlap_counts = Counter()
        num_unknown = 0
        max_unknown = 2 * max(template_sizes) * (1 / min_dice - 1) + 1
        for end in range(start + 1, len(words)):
            if (bigram := (words[end - 1], words[end])) in inverted_index:
                seen[bigram] += 1
                overlap_counts.update(
                    template_id
                    for template_id, count in inverted_index[bigram]
                    if seen[bigram] <= count
                )
            elif (num_unknown := num_unknown + 1) > max_unknown:
                return
            for template_id, count in (
                overlap_counts.items()
                if end in clause_ends and seen.total() * 3 >= end - start
                else ()
            ):
                if (
                    dice := 2 * count / (end - start + template_sizes[template_id])
                ) >= min_dice:
                    yield -count * dice, templates[template_id][0], start, end, dice

    for doc_id, text in rows:
        clauses = list(filter(None, map(words_of, re.split(r"\n|[.!?,;:][ \t]", text))))
        words, bounds = sum(clauses, []), list(accumulate(map(len, clauses), initial=0))
        clause_ends = {bound - 1 for bound in bounds}
        matches = sorted(
            (
                match
                for start in bounds
                for match in find_matches(words, start, clause_ends)
            ),
            reverse=True,
        )
        candidates = sorted({match[1:3]: match for match in matches}.values())
        deduplicated = [
            a
            for a in candidates
            if not any(
                b < a and b[1] == a[1] and b[2] <= a[3] and a[2] <= b[3]
                for b in candidates
            )
        ]
        non_overlapping = [
            a
            for a in deduplicated
            if not any(b < a and b[2] <= a[3] and a[2] <= b[3] for b in deduplicated)
        ]
        results.append(
            (
                doc_id,
                *(non_overlapping[0][1::3] if non_overlapping else (None, None)),
                sorted({match[1] for match in non_overlapping}),
            )
        )
    return results


def test_detects_notices_regardless_of_formatting(spark):
    commented = "\n".join(
        f" * {line}" for line in STANDARD_TEXTS["Apache-2.0"].splitlines()
    )
    texts = [
        f"Copyright (c) 2021 Made Up Ltd\n\n{STANDARD_TEXTS['MIT']}",
        f"/*\n{commented}\n */\n{generate_text(1, 900)}",
        f"{generate_text(2, 50_000)}\nRELEASED under the mit licence!\n{generate_text(3, 20)}",
        "Copyright 2020 Somebody. All rights reserved.\nLicensed under CC BY-NC 4.0.",
        "This work is licensed under the GNU General Public License, version 2.",
        "Our work is licensed under the GNU General Public License, version 3.",
        "She studied at MIT and has a licence to drive.",
    ]
    assert sorted(collect_rows(scan_licences(documents(spark, enumerate(texts))))) == [
        (0, "MIT", 1.0, ["MIT"]),
        (1, "Apache-2.0", 1.0, ["Apache-2.0"]),
        (2, "MIT", 1.0, ["MIT"]),
        (3, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0", RESERVED]),
        (4, "GPL-2.0", 1.0, ["GPL-2.0"]),
        (5, "GPL-3.0", 20 / 22, ["GPL-3.0"]),
        (6, None, None, []),
    ]


def test_detects_notices_inside_long_line(spark):
    notices = {"CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0."}
    notices |= {
        licence: " ".join(STANDARD_TEXTS[licence].split())
        for licence in ("MIT", "ISC", "GPL-3.0")
    }
    texts = [
        f"{generate_text(5, 2000)}. {notice} {generate_text(6, 2000)}"
        for notice in notices.values()
    ]
    result_df = scan_licences(documents(spark, enumerate(texts)))
    assert_rows_equal(result_df.select("doc_id", "licence"), list(enumerate(notices)))


def test_handles_real_world_layouts_versions_and_negations(spark):
    bsd_text = STANDARD_TEXTS["BSD-3-Clause"]
    code = "\n".join(f"x{n} = compute({n})" for n in range(200))
    spaced_bsd = re.sub(r"\s(\d\. )", r"\n\n\1", bsd_text)
    cc_notice = "This work is licensed under a Creative Commons Attribution-NonCommercial {} License."
    gpl_notice = "This work is {} under the GNU General Public License, version {}."
    cases = {
        f"{spaced_bsd}\n\n{code}": ["BSD-3-Clause"],
        re.sub(r"\d\. ", "* ", spaced_bsd): ["BSD-3-Clause"],
        f"Copyright (c) 2020, Made Up Ltd\nAll rights reserved.\n\n{spaced_bsd}": [
            "BSD-3-Clause",
            RESERVED,
        ],
        STANDARD_TEXTS["BSD-2-Clause"]: ["BSD-2-Clause"],
        "\n".join([code, *textwrap.wrap(STANDARD_TEXTS["MIT"], 60), code]): ["MIT"],
        f"{STANDARD_TEXTS['ISC']}\n{STANDARD_TEXTS['MIT']}": ["MIT", "ISC"],
        "Copyright 2020 Acme, released under the MIT License.": ["MIT"],
        f"// SPDX-License-Identifier: MIT\n{code}": ["MIT"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "SPDX-License-Identifier: Made-Up-1.0": [],
        f"  GNU LESSER GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n{generate_text(1, 900)}": [
            "LGPL-3.0"
        ],
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{generate_text(1, 900)}": [
            "CC0-1.0"
        ],
        gpl_notice.format("licensed", 1): ["GPL-1.0"],
        gpl_notice.format("licensed", "2.0"): ["GPL-2.0"],
        gpl_notice.format("licensed", 4): [],
        gpl_notice.format("not licensed", 3): [],
        gpl_notice.format("no longer\nlicensed", 3): [],
        cc_notice.format("3.0 Unported"): ["CC-BY-NC-3.0"],
        cc_notice.format("1.0 International"): [],
        "Compare it with, for one, the GNU Lesser General Public License, version 2.1.": [],
        (generate_text(2, 1000) + ".\n") * 500 + STANDARD_TEXTS["MPL-2.0"]: ["MPL-2.0"],
    }
    result_df = scan_licences(documents(spark, enumerate(cases))).drop("dice")
    assert_rows_equal(
        result_df,
        [
            (n, next(iter(licences), None), sorted(licences))
            for n, licences in enumerate(cases.values())
        ],
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(4)
    templates = [
        (f"L{template_id}", generate_text(template_id, rng.randint(1, 40)))
        for template_id in range(30)
    ]

    def mutate_random_template():
        words = rng.choice(templates)[1].split()
        return " ".join(
            [
                *words[rng.randint(0, len(words) // 2) :],
                generate_text(rng.random(), rng.choice([0, 2, 9])),
            ]
        )

    rows = [
        (
            n,
            rng.choice([" ", ". ", "\n", "\n \n"]).join(
                mutate_random_template() for _ in range(1 + n % 3)
            ),
        )
        for n in range(400)
    ]
    assert_rows_equal(
        scan_licences(documents(spark, rows), templates, min_dice),
        brute_force(rows, templates, min_dice),
    )


def test_edge_case_rows(spark):
    rows = [*make_edge_case_documents(), *[(1, "Released under the ISC License.")] * 2]
    result_df = scan_licences(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        result_df,
        [(n, "ISC", 1.0, ["ISC"]) if n == 1 else (n, None, None, []) for n, _ in rows],
    )


def test_empty_table(spark):
    assert scan_licences(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force_without_python_udfs(spark):
    expected = brute_force(
        sample_rows("documents", "doc_id", "text"), standard_templates(), 0.8
    )
    result_df = document_licences(spark, data_dir("sf0.01"))
    assert_rows_equal(result_df, expected)
    assert len({licence for _, licence, *_ in expected}) > 4
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", physical_plan(result_df)
    )
