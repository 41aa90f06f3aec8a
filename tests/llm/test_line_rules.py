"""Test base counts against a brute-force reference, and line rules on synthetic pages."""

import re
import unicodedata
from collections import Counter

from farmgate.llm import line_rules, queries
from farmgate.llm.line_rules import clean_lines
from tests.compare import assert_rows, get_physical_plan
from tests.llm.samples import make_documents, prose, split_words

RULE_VIOLATIONS = {
    "Home | World | Sport | Weather.": "navigation",
    "  » Read more...": "navigation",
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "We use cookies on this site.": "boilerplate",
    "© 2024 Quaravel Trading Company Ltd.": "boilerplate",
    "This program is released under the Invented Open License.": "boilerplate",
    "All rights reserved. No part of this publication may be reproduced, distributed or "
    "transmitted in any form or by any means, including photocopying or recording, without the "
    "prior written permission of the publisher.": "boilerplate",
    "Win$$$ big### now***. Go.": "symbols",
    "YOU WILL NOT BELIEVE THIS!": "shouting",
    "just a few loose words": "unpunctuated",
}
VALID_LINES = [
    "The prisoner was released under the amnesty of 1979.",
    "Мы открыли новое menu вчера.",
    "The court found that the firm had changed its privacy policy twice before the merger closed.",
]


def check_line_rules(line):
    """Return a truthy value if the line violates any rule (pure Python reference)."""
    n_entries = len(re.findall(line_rules.MENU_SEPARATOR_PATTERN, line, re.ASCII)) + 1
    stripped = re.sub(r"^\W+|\W+$", "", line.lower())
    notice_pattern = "|".join(line_rules.NOTICE_PHRASES)
    other_words = re.findall(r"\w+", re.sub(notice_pattern, " ", line.lower()))
    other_text = "".join(
        w for w in other_words if not w.startswith(tuple(line_rules.NOTICE_STEMS))
    )
    n_other, n_letters = (sum(map(str.isalpha, text)) for text in (other_text, line))
    is_copyright = line.lstrip().startswith("©") and len(line) <= 80
    categories = "".join(map(unicodedata.category, line))
    return (
        n_entries >= max(len(line) / 30, 3)
        or (len(line) <= 30 and stripped in line_rules.MENU_ENTRIES)
        or (
            re.search(notice_pattern, line.lower())
            and (is_copyright or n_other <= 0.7 * n_letters)
        )
        or sum(map(line.count, "#*$%&|<>")) > 0.1 * len(line)
        or (
            len(line) >= 20
            and "LuLu" in categories
            and not re.search("Ll|Lo", categories)
        )
        or not re.search(line_rules.SENTENCE_END_PATTERN, line, re.ASCII)
    )


def reference_filter_result(text):
    cleaned = "\n".join(
        line
        for line in text.split("\n")
        if not (split_words(line) and check_line_rules(line))
    )
    return cleaned, not base_counts(text)[-1] and 10 * len(cleaned) >= 7 * len(text)


def base_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 2 * n_repeated > len(words),
    )


def test_counts_and_verdicts_match_reference_and_labels(spark, corpus_dir, table):
    result_df = queries.line_rule_verdicts(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    rows = {row.doc_id: row for row in result_df.collect()}
    assert_rows(
        [tuple(row[:7]) for row in rows.values()],
        [(n, *base_counts(text)) for n, text in table("documents", "doc_id", "text")],
    )
    assert_rows(
        [(row.doc_id, row.text, row.kept) for row in rows.values()],
        [
            (n, *reference_filter_result(text or ""))
            for n, text in table("documents", "doc_id", "text")
        ],
    )
    label_matches = [
        rows[n].kept == quality
        for n, quality in table("labels", "doc_id", "quality")
        if n in rows and not rows[n].base_failed
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)


def test_removes_invalid_lines_and_rejects_low_quality_documents(spark):
    valid_lines = [
        "",
        "文章はここで終わる。",
        'He said "stop." and then',
        prose(5, 200) + " We use cookies.",
    ]
    valid_lines += VALID_LINES
    mostly_valid = "\n".join([*RULE_VIOLATIONS, *valid_lines])
    mostly_invalid = "\n".join([*RULE_VIOLATIONS, prose(6, 30)])
    rows = [(7, mostly_valid), (7, mostly_invalid), (None, None)]
    accepted, rejected, empty = clean_lines(make_documents(spark, rows)).collect()

    assert accepted.kept and accepted.text == "\n".join(valid_lines)
    assert list(map(tuple, accepted.removed_lines)) == list(
        enumerate(RULE_VIOLATIONS.values())
    )
    assert (
        not rejected.kept and not rejected.base_failed and rejected.text == prose(6, 30)
    )
    assert (empty.text, empty.lost_share, empty.kept) == ("", 0.0, False)
