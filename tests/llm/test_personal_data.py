"""Personal data: exact rules against plain patterns, slopes against differences, held-out texts."""

import random
import re

import numpy as np

from quarry.llm import personal_data as pd_

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card":
                total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits[::-1]))
                if not 16 <= len(digits) <= 19 or total % 10:
                    continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            found.append((kind, *m.span()))
    return found


def test_rules_equal_their_patterns():
    random.seed(8)
    parts = ["@", "a", "b.c", ".", "-", " ", "+1", "25", "256", "0", "(5", ")", "é", "\n", "%", "4111 1111 1111 1111", "9.8.7.6"]
    for _ in range(20_000):
        text = "".join(random.choices(parts, k=random.randrange(14)))
        assert pd_.rule_spans(text) == plain_spans(text), text
    for text in ("1" * 200_000, "a" * 200_000 + "@", "@" * 200_000, "999." * 50_000, "+" + "1 " * 100_000):
        assert pd_.rule_spans(text) == []  # in linear time


def test_slopes_equal_differences():
    rng = np.random.default_rng(9)
    model = pd_.new_tagger(("a", "b"), rng, hidden=3)
    model = pd_.Tagger(model.kinds, *(w.astype(np.float64) + rng.normal(0, 0.1, w.shape) for w in model[1:]))
    codes, tags = rng.integers(0, 130, (4, 7)), rng.integers(0, 5, (4, 7))
    loss, slopes = pd_.loss_and_slopes(model, codes, tags)
    for weights, slope in zip(model[1:], slopes):
        for place in rng.permutation(np.flatnonzero(slope))[:12]:
            weights.flat[place] += 0.01
            higher = pd_.loss_and_slopes(model, codes, tags)[0]
            weights.flat[place] -= 0.02
            lower = pd_.loss_and_slopes(model, codes, tags)[0]
            weights.flat[place] += 0.01
            assert np.isclose((higher - lower) / 0.02, slope.flat[place], rtol=0.02, atol=2e-3)


def test_windows_are_put_together_over_the_whole_text():
    text = "call (956) 555-0122 now, not 10.0.0.1 or a"
    pieces = [("phone", 5, 14, 3.0), ("phone", 5, 19, 5.0), ("email", 11, 19, 1.0), ("phone", 29, 37, 9.0), ("card", 0, 4, 2.0)]
    fixed = [("ip", 29, 37)]
    assert pd_.put_together(text, pieces, fixed) == [*fixed, ("phone", 5, 19)]


def made_up_text(rng, known):
    """Words around one piece of personal data, made up for the test; ``known``: in a form that the rules find."""
    words = " ".join("".join(rng.choice("abcdefghinorst") for _ in range(rng.randrange(2, 9))) for _ in range(60)).split()
    if rng.random() < 0.5:
        own = f"{rng.choice('abcdef')}{rng.choice('ghijk')}.{rng.randrange(10, 99)}{'@' if known else ' @ '}mail{rng.randrange(9)}.example.com"
    else:
        own = f"{'+1 ' if known else ''}({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    at = rng.randrange(len(words))
    before = "".join(w + " " for w in words[:at])
    return before + own + " " + " ".join(words[at:]), len(before), len(before) + len(own)


def test_the_network_finds_forms_that_the_rules_miss(spark):
    rng = random.Random(10)
    seen = [(i, made_up_text(rng, True)[0], "clash") for i in range(600)] + [(600 + i, f"part {i}.{i % 7}. of the text", "clash") for i in range(100)]
    docs = spark.createDataFrame(seen, "doc_id long, text string, spans string")
    model = pd_.train(pd_.rule_labelled(docs))
    held = [made_up_text(rng, False) for _ in range(200)]
    clean = [" ".join(re.sub(r"[0-9@+().-]+", " ", made_up_text(rng, True)[0]).split()) + f" see part {i}.{i % 5}." for i in range(200)]
    texts = [t for t, *_ in held] + clean + [None, "", "x" * 3000 + " +1 (212) 555-0199 " + "y" * 3000]
    rows = {r.doc_id: r for r in pd_.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    assert len(rows) == len(texts) and all(rows[i].rule_spans == "" for i in range(402))
    right = sum(rows[i].spans.split(":")[1:] == [str(a), str(b)] for i, (_, a, b) in enumerate(held))
    assert right >= 180, right
    assert sum(rows[i].spans != "" for i in range(200, 402)) <= 2
    for text in ("call (212) 555-0199", "+1 (212) 555-0199", "at 5", "5"):  # up to the end of the text
        assert all(0 <= a < b <= len(text) for _, a, b, _ in pd_.network_spans(model, [text])[0])
    assert rows[402].spans == rows[402].rule_spans == "phone:3001:3018" and rows[402].n_phone == 1


def test_tables_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "no numbers", "x")], "doc_id long, text string, n_ip string")
    assert pd_.train(pd_.rule_labelled(docs)) is None
    assert pd_.find(docs, None).head().spans == ""
    assert pd_.find(docs.limit(0), None).count() == 0
