"""Secret scans against plain regular expressions. All credentials here are made up for the test."""

import hashlib
import os
import re

import pytest

from aerolens.llm import queries
from aerolens.llm.secrets import RULES, find_secrets
from aerolens.llm.trigrams import trigram_query

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KEY = "AKIA" + "Q7" * 9

TEXTS = [
    (1, f'say Password : "hunter22" then {KEY} and {"0f" * 15}.'),
    (2, "token=token = abcdefgh"),  # the first finding is too short, and covers the start of another
    (3, "API_KEY='x' apikey:abcdef TOKEN==abcde"),
    (4, None),
    (5, ""),
    (6, "\U0001f511 é secret=\"пароль\" passwd = a.b-c/d+e= \U0001f511" + "ab" * 12),
    (7, f"{'AKIA' * 6} {'a' * 23} {'a' * 24}g"),
    (8, "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1B2" * 9 + " https://me:open-sesame@host.example/x"),
    (8, "the same doc_id with another text: secret=another-one"),
    (None, "secret=nobody-owns-this"),
    (None, "secret=nobody-owns-this"),
]


def basic_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def basic(secrets):
    return [tuple(s) for s in secrets if s["kind"] in ("assign", "access", "hex")]


def test_basic_kinds_equal_plain_search(spark):
    rows = find_secrets(spark.createDataFrame(TEXTS, "doc_id long, text string")).collect()
    got = sorted((str(r["doc_id"]), basic(r["secrets"])) for r in rows)
    assert got == sorted((str(i), basic_spans(t or "")) for i, t in TEXTS)


def test_other_kinds(spark):
    text = TEXTS[7][1]
    (row,) = find_secrets(spark.createDataFrame([(8, text)], "doc_id long, text string")).collect()
    found = {s["kind"]: text[s["start"] : s["end"]] for s in row["secrets"]}
    assert found == {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github": "ghp_" + "a1B2" * 9,
        "url_password": "https://me:open-sesame@",
    }


def test_many_findings_in_one_text(spark):
    text = "x token = abcdef1 " * 3000
    (row,) = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert basic(row["secrets"]) == basic_spans(text)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, rules int, hash string, text_hash int, secrets string, id int"
    assert find_secrets(spark.createDataFrame([], schema)).collect() == []
    one = find_secrets(spark.createDataFrame([(1, "secret=abcdefg", 1, "h", 2, "s", 3)], schema)).collect()
    assert [basic(r["secrets"]) for r in one] == [[("assign", 0, 14)]]


def test_every_match_holds_the_trigrams_asked_for():
    examples = {"assign": "Api_Key: abcdefg", "access": KEY, "github": "gho_" + "a" * 36, "slack": "xoxb-" + "1" * 12}
    for rule in RULES:
        clauses = trigram_query(rule.pattern)
        if rule.kind in examples:
            text = examples[rule.kind].lower()
            assert any(all(t in text for t in clause) for clause in clauses)
    assert trigram_query("[0-9a-f]{24,}") == trigram_query("(abc)?x*") == []
    assert trigram_query("ab[cd]e|xyz+") == [frozenset(["abc", "bce"]), frozenset(["abd", "bde"]), frozenset(["xyz"])]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registered_scan(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    rows = queries.document_secrets(spark, folder).collect()
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()

    def digest(text):
        return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in basic_spans(text or "")).encode()).hexdigest()

    assert sorted((r["doc_id"], r["base_sha256"]) for r in rows) == sorted((t["doc_id"], digest(t["text"])) for t in texts)
    assert all(r["n_assign"] + r["n_access"] + r["n_hex"] <= len(r["spans"].split(",")) for r in rows if r["spans"])
