"""The positional index of licence words against a scan of every place of every text."""

import random
import re

from tidemark.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def places(text, notices):
    """Label and first word of each notice that a text has, found by trying all places."""
    words = WORD.findall((text or "").lower())
    found = []
    for notice in notices:
        template, key = notice.words.split(), notice.key.split()
        at = next(i for i in range(len(template)) if template[i:i + len(key)] == key)
        for start in range(-len(template), len(words)):
            same = [0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(template)]
            if sum(same) >= licenses.WORDS_IN_PLACE * len(template) and all(same[at:at + len(key)]):
                found.append((max(start, 0), notice.label))
    return sorted(found)


def made_up_texts():
    """Invented texts with notices that are whole, cut short, misspelt or run into each other."""
    r = random.Random(8)
    every = [n.words for n in licenses.PHRASES + licenses.NOTICES]
    texts = [None, "", " \n", "license", *every]
    for _ in range(150):
        words = []
        for _ in range(r.randint(1, 4)):
            notice = r.choice(every).split()
            for _ in range(r.choice([0, 0, 1, 2, 5])):
                notice[r.randrange(len(notice))] = r.choice(["software", "other", "license"])
            words += notice[r.choice([0, 0, 1, 2]):] + r.choices(["the", "free", "public", "x"], k=r.randint(0, 6))
        texts.append(r.choice([" ", ", ", "\n// "]).join(w.upper() if r.random() < 0.2 else w for w in words))
    return texts


def test_every_notice_is_found_and_no_other(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[9], "clash")] * 2,
                               "doc_id long, text string, score string").repartition(3)
    got = licenses.find_licences(df).collect()
    assert len(got) == len(texts) + 2
    seen = set()
    for row in got:
        for column, notices in ((row.phrases, licenses.PHRASES), (row.notices, licenses.NOTICES)):
            expected = places(row.text, notices)
            assert [(p.start, p.label) for p in column] == expected, row.text
            seen |= {label for _, label in expected}
        assert row.n_words == len(WORD.findall((row.text or "").lower()))
        assert 0 <= row.score < 1 and (row.score > 0) == bool(row.phrases or row.notices)
    assert seen == {n.label for n in licenses.PHRASES + licenses.NOTICES}


def test_an_empty_table_has_no_licences(spark):
    assert licenses.find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
