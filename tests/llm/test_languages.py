import random

from tabsift.llm import languages

#: Syllables of three invented languages.
SOUNDS = {"aa": ["ta", "ri", "mo", "len"], "bb": ["sch", "ung", "ö", "keit"], "cc": ["да", "не", "ло", "ст"]}


def text(rng, name, n):
    return " ".join("".join(rng.choices(SOUNDS[name], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    names = [rng.choice(list(SOUNDS)) for _ in range(600)]
    rows = [(i, text(rng, name, rng.randint(3, 40)).upper() if i % 9 == 0 else text(rng, name, 20), name, 0.5)
            for i, name in enumerate(names)]
    odd = [(1000, None, None, 1.0), (1001, "", "aa", 1.0), (1002, "12 ... !", "bb", 1.0), (1003, "١٢٣", None, 1.0),
           (1004, "zzzz qqqq xxxx jjjj", None, 1.0), (1005, "—", None, 1.0)]
    documents = spark.createDataFrame(rows + odd, "doc_id int, text string, lang string, score double")
    model = languages.fit_languages(documents.where("doc_id % 4 != 2"))
    got = {r.doc_id: r for r in languages.predict_languages(documents, model).collect()}
    assert len(got) == 606
    unseen = [i for i in range(600) if i % 4 == 2]
    assert sum(got[i].lang_pred == names[i] for i in unseen) >= 0.98 * len(unseen)
    assert all(0 <= r.score <= 1 for r in got.values())
    for i in (1000, 1001, 1002, 1003, 1005):
        assert (got[i].lang_pred, got[i].score, got[i].outlier) == ("und", 0, True)
    assert got[1004].lang_pred in SOUNDS and got[1004].outlier
    assert languages.predict_languages(documents.limit(0), model).collect() == []
