"""Ids and letters that are easily mistaken."""

from scour.llm.language import identify_language
from scour.llm.secrets import find_secrets


def test_large_ids_next_to_a_null_id_stay_exact(spark):
    # the credential is made up for the test
    rows = [(2**53 + 1, "password = abcdefgh12345"), (None, "nothing")]
    got = {r.doc_id: len(r.spans) for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert got == {2**53 + 1: 1, None: 0}


def test_text_of_emoji_and_digits_has_no_language(spark):
    training = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5)]
    odd = [(20, "\u2764\ufe0f 123", None), (21, "e\u0301t\u00e9", None)]
    docs = spark.createDataFrame(training + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_language(docs, docs).collect()}
    assert got[20] == "und" and got[21] != "und" and got[0] == "en"
