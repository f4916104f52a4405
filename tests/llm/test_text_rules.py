"""Operators built from DataFrame functions against plain Python."""

from __future__ import annotations

from collections import Counter

from made_up import ODD, blank_words, documents, plain_words, prose
from tidewater.llm import decontamination, licenses, quality_rules


def test_rule_counts_equal_plain_python(spark):
    repeated = prose(1, 30)
    texts = [*ODD, repeated + "\n" + repeated, "a b c a b c a b c", "a a a a", "# x\n\n# x\n \n|", *(prose(k, 80, "ab") for k in range(20))]

    def counts(text):
        words = blank_words(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if blank_words(line)]
        return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(again))

    judged = quality_rules.judge(documents(spark, texts))
    got = {r.doc_id: tuple(r)[1:6] for r in judged.collect()}
    assert got == {k: counts(t) for k, t in enumerate(texts)}
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_prose_is_kept_and_symbols_are_not(spark):
    text = " ".join(f"the {w}" for w in prose(4, 200).split())
    got = quality_rules.judge(documents(spark, [text, text.replace(" ", "*** "), text.replace(" ", "!! "), text[:60]])).collect()
    assert [r.kept for r in sorted(got)] == [True, False, False, False]


def test_prose_of_other_languages_is_kept(spark):
    """Made-up paragraphs of over 50 words."""
    italian = ("Il treno parte ogni mattina dalla stazione vecchia e attraversa la valle fino al mare. I viaggiatori guardano dal finestrino "
               "le vigne, i mulini e le case di pietra che la nebbia copre quasi sempre. Quando piove, il viaggio dura un'ora di più, ma "
               "nessuno si lamenta, perché il bar del terzo vagone serve un caffè molto buono e racconta storie di altri tempi.")
    russian = ("Каждое утро поезд уходит со старой станции и идёт через долину к морю. Пассажиры смотрят в окно на виноградники, мельницы и "
               "каменные дома, которые почти всегда закрывает туман. Когда идёт дождь, дорога занимает на час больше, но никто не жалуется, "
               "потому что в третьем вагоне подают хороший кофе и рассказывают истории о прежних временах, о людях, которые строили "
               "эту дорогу, и о зимах, когда снег лежал выше крыш.")
    got = quality_rules.judge(documents(spark, [italian, russian])).collect()
    assert [(r.kept, r.broken_rules) for r in got] == [(True, "")] * 2


def test_license_places(spark):
    texts = [*ODD, "MIT License", "the MIT-License, mit license mit", "GNU General Public", "cc_by CC BY",
             "Licensed under the very Apache License, Version 2.0.", "a " * 300 + "apache license", None]

    def base(text):
        words, found = plain_words(text), []
        for phrase, label in licenses.PHRASES.items():
            size = len(phrase.split())
            found += [(k, label) for k in range(len(words)) if words[k:k + size] == phrase.split()]
        places = [k for k, _ in found]
        return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))

    rows = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert {k: tuple(r)[1:6] for k, r in rows.items()} == {k: base(t) for k, t in enumerate(texts)}
    assert rows[len(ODD) + 4].labels == "apache,apache-2.0"    # one word put in


def test_contamination_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 20)    # several blocks
    items = [prose(k, n) for k, n in ((1, 40), (2, 13), (3, 5), (4, 1))] + [None, "", prose(2, 13).upper()]
    texts = [*ODD, f"{prose(9, 30)}, {items[0].title()}!", " ".join(items[0].split()[3:17]), items[1] + prose(8, 600), items[2], items[3],
             prose(7, 100), " ".join(items[0].split()[:12])]
    windows = {}
    for k, item in enumerate(items):
        words = plain_words(item)
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at:at + 13]), set()).add(str(k))

    def expected(text):
        words, hit, found = plain_words(text), set(), set()
        for window, of in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= of
        return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)

    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contamination(documents(spark, texts), table)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == {k: expected(t) for k, t in enumerate(texts)}
    clean = decontamination.drop_contaminated(documents(spark, texts), table.limit(0))
    assert clean.count() == len(texts) and clean.columns == documents(spark, []).columns
