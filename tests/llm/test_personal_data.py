"""Personal data: patterns against plain regular expressions, the word model on new sentences. All data is made up."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from hostlens.llm.crf import ChainModel
from hostlens.llm.personal_data import pattern_spans, personal_data


def plain_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (rule, good) in rules.items() for m in re.finditer(rule, text) if good(m[0])]


def test_patterns_match_plain_expressions():
    rng = random.Random(9)
    pieces = ["a.b", "@", "x-y.com", "_", "..", " ", "+1", "(20) ", "10.0.0.1", ".", "256", "001", "4111 1111 1111 1111", "4", "-", "é", "79927398713"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(0, 14)))
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("a" * 300_000 + "1" * 300_000) == []


def test_decoding_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(2)
    model = ChainModel(rng.standard_normal((6, 3)), rng.standard_normal((3, 3)), rng.standard_normal(3))
    lengths = [1, 5, 3, 5, 2]
    features, starts = rng.integers(0, 6, (sum(lengths), 2)), np.cumsum([0, *lengths[:-1]])
    labels = model.decode(features, starts)

    def score(x, y):
        return model.first[y[0]] + model.features[x].sum(1)[range(len(y)), y].sum() + sum(model.pairs[a, b] for a, b in itertools.pairwise(y))

    for start, n in zip(starts, lengths, strict=True):
        x = features[start : start + n]
        assert max(itertools.product(range(3), repeat=n), key=lambda y: score(x, list(y))) == tuple(labels[start : start + n])


# Made up for this test and not among the training sentences. Names stand in brackets.
SENTENCES = """
Yesterday [Maria Lindqvist] opened the new library in the harbour district.
The report was written by [Thomas Okafor] and checked twice.
[Sarah Whitfield] teaches chemistry at a school near the coast.
We asked [Daniel Moreau] whether the bridge would reopen.
My name is [Torvald Eskelinen] and I rent the flat upstairs.
Please contact Mr. [Castellanos] about the broken window.
Dear Mrs. [Abernathy], your parcel has arrived.
Dr. [Ingrid Vasquez] will see you at nine.
Kind regards, [Bertram Holloway]
When the rain stopped, [Julia Ferreira] walked home along the canal.
The prize went to [Peter Novak], who had trained all winter.
After lunch [Emma] and [Paul] repaired the fence.
Nobody knew that [Omar Bensaid] had left the city.
The patient [Leopold Zhang], a baker, was sent home.
With this in mind, the Council voted against the plan.
And then nothing happened. Nobody came. The lights went out.
Thing is, the License does not cover modified files.
From Monday the Northern Line runs every five minutes.
Our Terms of Service changed. Read them before you continue.
Every Spring the Danube floods the lower fields.
Der Hund schläft unter dem Tisch, und die Katze sitzt am Fenster.
In der Stadt gibt es einen Markt. Viele Leute kaufen dort Brot.
Le marché ouvre tôt. Les clients arrivent avant midi.
BUY NOW!! LIMITED OFFER!! ONLY TODAY!!
Home | Products | About Us | Contact | Careers
Python and Java are common languages. Rust is newer.
To install the package, run the Setup program. Then restart Windows.
The name is already taken. Choose another one.
Is the Museum of Modern Art open on Sundays? Yes.
Contact us for details. Opening hours vary.
Paris is the capital of France. Berlin is larger.
He likes coffee. She prefers tea. They both hate mornings.
Later [Wolfgang Prütz] sold the mill to a neighbour.
The choir is led by [Ngozi Adeyemi] since last autumn.
""".strip().splitlines()


def test_precision_and_recall_of_names(spark):
    texts = dict(enumerate(re.sub(r"[\[\]]", "", line) for line in SENTENCES))
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, texts[r.doc_id][s.start : s.end]) for r in personal_data(documents).collect() for s in r.found if s.kind == "name"}
    names = {(k, name) for k, line in enumerate(SENTENCES) for name in re.findall(r"\[(.*?)\]", line)}
    assert len(found & names) >= 0.9 * len(found)
    assert len(found & names) >= 0.8 * len(names)


def test_names_and_secrets_in_new_sentences(spark):
    texts = {
        1: "We met.\nMy name is Carla Jensen and I agree.",
        2: 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"',
        3: "The river runs past the old mill. By the way, the Town Hall is open.",
        4: None,
        5: "",
        6: "Write to é.anna@example.com or +44 (20) 5550 1234",
    }
    documents = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, found int")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.found] for r in personal_data(documents).collect()}
    assert found == {
        1: [("name", "Carla Jensen")],
        2: [("secret", "24be64439e3e49cf46b2d7c90f3602a3d0b907ff")],
        3: [],
        4: [],
        5: [],
        6: [("email", ".anna@example.com"), ("phone", "+44 (20) 5550 1234")],
    }
    assert personal_data(documents.limit(0)).count() == 0
