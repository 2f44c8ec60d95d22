import random

from kneelab.llm import secrets

# made-up credentials for the test
KEYS = [f"AKIA{i:016d}" for i in range(20)]


def test_secrets_are_found_in_place_and_masked(spark):
    rows = [(i, f"é say {k} and anextraordinarilylongword", "src") for i, k in enumerate(KEYS)] + [(None, None, None)]
    d = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = secrets.findings(d).collect()
    assert len(got) == 40 and all(r.is_secret == r.token.startswith("AKIA") for r in got)
    assert all(rows[r.doc_id][1][r.start:r.end] == r.token for r in got)
    masked = {r.doc_id: r.text for r in secrets.redact(d).collect()}
    assert masked[3] == "é say [secret] and anextraordinarilylongword" and masked[None] is None
    assert secrets.redact(d.limit(0)).count() == 0


def test_clean_texts_stay_as_they_are_without_labels_of_both_kinds(spark):
    clean = [(1, "anextraordinarilylongword", "src"), (2, "call 9807915762804490", "src")]
    for rows in (clean, clean[1:], [*clean[1:], (3, KEYS[0], "src")]):
        d = spark.createDataFrame(rows, "doc_id long, text string, source string")
        assert {r.doc_id: r.text for r in secrets.redact(d).collect()} == {i: t.replace(KEYS[0], "[secret]") for i, t, _ in rows}


def test_assigned_values_of_any_length_and_spacing_are_masked(spark):
    # made-up credentials for the test
    long = "correct horse 7 battery staple " * 12
    lines = {'password = "hunter2secret"': 'password = "[secret]"', "password: 'pa$$ w!rd'": "password: '[secret]'",
             f'aws_secret_access_key = "{"a1B2" * 10}"': 'aws_secret_access_key = "[secret]"', "pwd=x7 x7": "pwd=[secret] x7",
             'github_access_token: "q9$z"': 'github_access_token: "[secret]"', "The key: the old one.": "The key: the old one.",
             'token = "your_access_token_here"': 'token = "your_access_token_here"', f'passphrase: "{long}"': 'passphrase: "[secret]"',
             f'password{" " * 30}={" " * 30}"a 1"': f'password{" " * 30}={" " * 30}"[secret]"', '{"token": "z1", "n": 2}': '{"token": "[secret]", "n": 2}',
             "Authorization: Bearer ab12.cd34-ef": "Authorization: Bearer [secret]", "A bearer of news": "A bearer of news", "monkey = b4": "monkey = b4",
             f"{'k9Zq' * 5} key={'k9Zq' * 5}": "[secret] key=[secret]"}
    rows = [(i, t, "src", 1) for i, t in enumerate([*lines, *(f"anextraordinarilylongword{'x' * (i % 3)}" for i in range(20))])]
    d = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, _id int").withColumnRenamed("_id", "key")
    masked = secrets.redact(d)
    got = {r.doc_id: r.text for r in masked.collect()}
    assert [got[i] for i in range(len(lines))] == list(lines.values())
    assert masked.columns == d.columns and masked.count() == len(rows) + 1


def test_planted_tokens_without_an_assignment(spark):
    """The forest learns from assigned values and finds most bare ones, and few long words of the corpus."""
    rng = random.Random(6)
    token = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=rng.randrange(24, 44)))
    parts = ["release", "candidate", "service", "worker", "model", "report", "season"]
    word = lambda: "-".join(rng.choices(parts, k=4)) + f"-{rng.randrange(100)}"
    rows = [(i, f"api_key = {token()} and the {' '.join(parts)} of {word().translate(str.maketrans('', '', '0123456789'))}", "a") for i in range(150)]
    rows += [(1000 + i, f"we saw {token()} here", "a") for i in range(100)] + [(2000 + i, f"we saw {word()} here", "a") for i in range(100)]
    got = secrets.findings(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("doc_id >= 1000").collect()
    found = [sum(r.is_secret for r in got if r.doc_id // 1000 == k) for k in (1, 2)]
    assert found[0] >= 90 and found[1] <= 10, found


def test_a_text_with_very_many_secrets(spark):
    text = " ".join(f"key=a{i}" for i in range(30_000))
    d = spark.createDataFrame([(1, text, None), (2, "an ordinary text", None)], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in secrets.redact(d).collect()} == {1: " ".join(["key=[secret]"] * 30_000), 2: "an ordinary text"}
