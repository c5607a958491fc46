"""Secret scan: patterns propose candidates, a random forest removes the false positives.

The forest judges a candidate's length, the transitions between its characters, how much of
it dictionary words cover, whether it lies in a path, and the words next to it. It is
trained from labelled findings; ``starter_findings`` makes a first set to use until reviewed
findings are at hand.

Whole texts are scanned. Null and empty texts have no findings. Repeated documents and
repeated secrets are reported each where they stand.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.trees import Forest, cut_points, grow, stacked, to_bins

#: Names that announce a secret, and names that announce a harmless value of the same look.
SECRET_NAMES = ("token", "secret", "password", "passwd", "pwd", "apikey", "api_key", "api-key", "access_key", "private_key", "credential", "auth", "bearer")
PLAIN_NAMES = ("commit", "sha", "sha1", "sha256", "md5", "checksum", "digest", "hash", "etag", "uuid", "guid", "id", "revision", "version", "build", "isbn", "file", "path", "url")
#: Words that fill in for a secret in examples, or make up names.
DICTIONARY = (
    "access", "account", "admin", "api", "auth", "bucket", "build", "cache", "change", "client", "config", "data", "default", "demo", "dummy",
    "enter", "error", "example", "file", "goes", "here", "image", "index", "insert", "key", "local", "login", "main", "model", "name", "none",
    "null", "page", "password", "path", "placeholder", "private", "public", "release", "replace", "sample", "secret", "server", "service",
    "session", "some", "string", "table", "test", "the", "this", "token", "user", "value", "version", "your",
)
WORDS = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
SIGN = re.compile(r"=>|:=|[:=]")
#: Any name with a secret's word in it, up to its sign.
NAME_BEFORE = re.compile(r"(?:" + "|".join(map(re.escape, (*SECRET_NAMES, "passphrase", "_key", "-key", "_pass"))) + r")[\w.-]{0,40}[\"'\])]{0,3}\s{0,3}$", re.IGNORECASE)
NAMED = re.compile(r"\s{0,3}(?:(?:Bearer|Basic)\s+)?(?:\"([^\"\n]{4,})\"|'([^'\n]{4,})'|([^\s\"',;]{4,}))", re.IGNORECASE)
#: The password in a URL, up to the last @ before its path.
IN_URL = re.compile(r"://[^\s/:@\"'<>]*:([^\s/\"'<>]+)@")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:(?:(?!-----).)*-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----|(?:\s*[A-Za-z0-9+/=]{20,})+)", re.DOTALL)
#: Keys that their first letters give away.
PREFIXED = re.compile(r"\b(?:AKIA|ASIA|gh[opsur]_|github_pat_|glpat-|sk-|[sr]k_live_|xox[abeoprs]-|AIza|npm_|hf_|SG\.|eyJ)[\w.-]{12,}")
FROM_DIGIT = re.compile(r"[0-9][A-Za-z0-9+/_=-]*")
TOKEN_LETTERS = frozenset(string.ascii_letters + "+/_=-")
MIN_LOOSE = 20
NEAR = re.compile(r"[A-Za-z][A-Za-z0-9_-]*")
SIGN_LAST = re.compile(r"\s*(?:=>|:=|[:=])\s*(?:(?:Bearer|Basic)\s+)?[\"']?$", re.IGNORECASE)
KINDS = {c: k for k, group in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits)) for c in group}
MIN_SCORE = 0.5


def describe(value: str, before: str, after: str) -> list[float]:
    """What the forest looks at."""
    n = max(1, len(value))
    kinds = [KINDS.get(c, 3) for c in value]
    steps = Counter(zip(kinds, kinds[1:]))
    shares = [steps[i, j] / n for i in range(4) for j in range(4)]
    letters = Counter(value)
    low = value.lower()
    near = [w.lower() for w in NEAR.findall(before)[-3:]]
    return [
        n,
        *shares,
        -sum(c / n * math.log2(c / n) for c in letters.values()),
        sum(map(len, WORDS.findall(low))) / n,
        sum(c in string.hexdigits for c in value) / n,
        sum(a == b for a, b in zip(value, value[1:])) / n,
        value.count("/") + value.count("\\") + value.count("."),
        float(before.rstrip("\"'").endswith(("/", "\\", "."))) + float(after[:1] in ("/", "\\")),
        max((i + 1 for i, w in enumerate(near) if any(s in w for s in SECRET_NAMES)), default=0),
        max((i + 1 for i, w in enumerate(near) if w in PLAIN_NAMES), default=0),
        float(IN_URL.search(before[-60:] + value + after[:1]) is not None),
        float(KEY_BLOCK.match(value) is not None),
        float(PREFIXED.match(value) is not None),
        float(NAME_BEFORE.search(SIGN_LAST.sub("", before)) is not None),
    ]


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of everything in the text that may be a secret.

    That is a value assigned to a name with a secret's word in it, a password in a URL, a
    private key block, a key with a known prefix, or any long token with a digit.
    """
    found = []
    for sign in SIGN.finditer(text):
        if NAME_BEFORE.search(text, max(0, sign.start() - 60), sign.start()) and (value := NAMED.match(text, sign.end())):
            found.append(value.span(value.lastindex))
    if "://" in text:
        found += [m.span(1) for m in IN_URL.finditer(text)]
    if "-----BEGIN " in text:
        found += [m.span() for m in KEY_BLOCK.finditer(text)]
    found += [m.span() for m in PREFIXED.finditer(text)]
    named, until = len(found), 0
    for token in FROM_DIGIT.finditer(text):
        start = token.start()
        while start > until and text[start - 1] in TOKEN_LETTERS:
            start -= 1
        until = token.end()
        if until - start >= MIN_LOOSE:
            found.append((start, until))
    if 0 < named < len(found) or named > 1:
        # Of overlapping candidates the first, and of those the longest, stays.
        kept: list[tuple[int, int]] = []
        for span in sorted(found, key=lambda s: (s[0], -s[1])):
            if not kept or span[0] >= kept[-1][1]:
                kept.append(span)
        return kept
    return found


def _described(text: str, start: int, end: int) -> list[float]:
    return describe(text[start:end], text[max(0, start - 60) : start], text[end : end + 20])


def starter_findings(count: int = 6000, seed: int = 7) -> list[tuple[str, str, str, int]]:
    """Labelled findings (before, value, after, is_secret) made by rule, all invented."""
    r = random.Random(seed)
    pick = lambda letters, n: "".join(r.choices(letters, k=n))
    mixed, hexes = string.ascii_letters + string.digits, "0123456789abcdef"
    word = lambda: pick(string.ascii_lowercase, r.randint(2, 9))
    prose = lambda: " ".join(word() for _ in range(r.randint(0, 6))) + " "
    secrets = (
        lambda: pick(hexes, r.choice((24, 32, 40, 48, 64))),
        lambda: pick(mixed, r.randint(16, 64)),
        lambda: pick(mixed + "+/", r.choice((40, 44, 86))) + "=" * r.randint(0, 2),
        lambda: pick(string.ascii_uppercase, 4) + pick(string.ascii_uppercase + string.digits, 16),
        lambda: word() + "_" + pick(mixed, r.randint(24, 36)),
        lambda: pick(mixed + "!#%&*+-@^_", r.randint(10, 24)),
    )
    harmless = (
        lambda: "_".join(r.choices(DICTIONARY, k=r.randint(2, 5))) + r.choice(("", "_1", "_2024")),
        lambda: r.choice("xX*0-") * r.randint(8, 40),
        lambda: "/".join((word(), r.choice(DICTIONARY), word(), word() + str(r.randint(0, 99)))),
        lambda: "-".join(pick(hexes, k) for k in (8, 4, 4, 4, 12)),
        lambda: pick(string.digits, r.randint(20, 30)),
        lambda: word() + r.choice(DICTIONARY).title() + r.choice(DICTIONARY).title() + word().title() + str(r.randint(0, 9)),
        lambda: "${" + r.choice(DICTIONARY).upper() + "_" + r.choice(DICTIONARY).upper() + "}",
    )
    found = []
    for i in range(count):
        quote, assign = r.choice(("", '"', "'")), r.choice((" = ", "=", ": "))
        kind = i % 4
        if kind < 2:  # a random value after the name of a secret
            value, name, label = r.choice(secrets)(), r.choice(SECRET_NAMES), 1
        elif kind == 2:  # a filled-in value, under any name
            value, name, label = r.choice(harmless)(), r.choice(SECRET_NAMES + PLAIN_NAMES), 0
        else:  # a random value that its name explains, or that only stands in prose
            value, name, label = r.choice(secrets[:2])(), r.choice((*PLAIN_NAMES, word())), 0
        if r.random() < 0.2:
            value, name = value.upper(), name.upper()
        found.append((prose() + name + assign + quote, value, quote + " " + prose(), label))
    common = lambda: r.choice((word().title, word))() + r.choice(("", "-", "_", ".")) + word() + pick(string.digits, r.randint(0, 4)) + r.choice(("", "!", "&3", "#"))
    chosen = lambda: r.choice((common, lambda: "-".join(word() for _ in range(3)), lambda: pick(mixed + "!&#%", r.randint(6, 14))))()
    prefixes = ("AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza", "npm_", "hf_")
    code = lambda: r.choice((word() + "." + word() + "()", word() + "(" + word() + ")", "self." + word(), word() + "." + word(), word() + "[0]", word() + "_" + word(), word(), word().title()))
    filled = lambda: code() if r.random() < 0.6 else r.choice((r.choice(harmless[:2] + harmless[6:])(), r.choice(("None", "null", "true", "false", "required", "string", "<password>", "os.environ[", "getpass()", "changeme"))))
    for i in range(count * 2 // 3):
        quote, assign = r.choice(("", '"', "'")), r.choice((" = ", "=", ": ", " := ", " => "))
        name = r.choice(("", word() + "_", "DB_")) + r.choice(SECRET_NAMES) + r.choice(("", "", "_key", "_" + word()))
        name = name.upper() if r.random() < 0.4 else name
        url = prose() + r.choice(("postgres", "mysql", "https", "redis", "amqp")) + "://" + word() + ":"
        kind = i % 10
        if kind < 2:  # a password that a person chose
            found.append((prose() + name + assign + quote, chosen(), quote + " " + prose(), 1))
        elif kind == 2:
            found.append((url, chosen(), "@" + word() + "/" + word(), 1))
        elif kind in (3, 6, 7):
            found.append((prose() + r.choice(("", word() + " = " + quote)), r.choice(prefixes) + pick(mixed, r.randint(16, 40)), quote + " " + prose(), 1))
        elif kind == 4:
            block = "PRIVATE KEY-----"
            found.append((prose() + "\n", f"-----BEGIN {r.choice(('', 'RSA ', 'EC '))}{block}\n{pick(mixed + '+/', r.randint(60, 900))}\n-----END {block}", "\n" + prose(), 1))
        else:  # a filled-in value, code or a plain word in the same places
            if r.random() < 0.3:
                name, quote = r.choice(("authors", "Author", "authority", "tokenizer", "tokens", "secretary")), ""
            before, after = r.choice(((prose() + name + assign + quote, quote + " "), (url, "@" + word())))
            found.append((before, filled(), after + prose(), 0))
    r.shuffle(found)
    return found


class SecretFilter:
    """A random forest that tells secrets from values that only look like them."""

    def __init__(self, forest: Forest):
        self.forest = forest

    @classmethod
    def train(cls, findings: list[tuple[str, str, str, int]], trees: int = 60, depth: int = 7, seed: int = 7) -> SecretFilter:
        """Learn from labelled findings: text before, value, text after, 1 for a secret."""
        values = np.array([describe(value, before[-60:], after[:20]) for before, value, after, _ in findings])
        labels, draw = np.array([f[3] for f in findings], float), np.random.default_rng(seed)
        cuts = cut_points(values, 64)
        binned, columns, grown = to_bins(values, cuts), values.shape[1], []
        for _ in range(trees):
            times = np.bincount(draw.integers(0, len(values), len(values)), minlength=len(values)).astype(float)
            usable = draw.integers(0, columns, (2**depth - 1, max(2, columns // 3)))
            grown.append(grow(binned, cuts, -labels * times, times, depth, usable, least_weight=2, shrink=1e-3))
        return cls(stacked(grown))

    def chance(self, described: list[list[float]]) -> np.ndarray:
        return self.forest.total(np.array(described)) / len(self.forest.leaf)

    def scan(self, text: Column) -> Column:
        """Candidates of each text: start (from 0) and length in code points, score, is_secret."""
        chance = self.chance

        @F.pandas_udf("array<struct<start:int,length:int,score:double,is_secret:boolean>>")
        def scanned(texts: pd.Series) -> pd.Series:
            spans = [(i, *span) for i, t in enumerate(texts) if t for span in candidates(t)]
            found: list[list[dict]] = [[] for _ in texts]
            for at in range(0, len(spans), 10_000):
                part = spans[at : at + 10_000]
                scores = chance([_described(texts.iloc[i], a, b) for i, a, b in part])
                for (i, a, b), score in zip(part, scores.tolist()):
                    found[i].append({"start": a, "length": b - a, "score": score, "is_secret": score >= MIN_SCORE})
            return pd.Series(found, dtype=object)

        return scanned.asNondeterministic()(text)


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``."""
    secrets = F.filter(findings, lambda f: f["is_secret"])
    done = F.aggregate(
        secrets,
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, f: F.struct(
            F.concat(acc["out"], F.substring(text, acc["at"] + F.lit(1), f["start"] - acc["at"]), F.lit(mark)).alias("out"),
            (f["start"] + f["length"]).alias("at"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + F.lit(1), F.length(text))),
    )
    return F.when(F.size(secrets) > 0, done).otherwise(text)


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text: str = "text", findings: list[tuple[str, str, str, int]] | None = None) -> DataFrame:
    """Per document: n_candidates, n_secrets and where the secrets lie, never their values."""
    model = SecretFilter.train(findings or starter_findings())
    scanned = documents.select(F.col(id_column), model.scan(F.col(text)).alias("found"))
    secrets = F.filter("found", lambda f: f["is_secret"])
    return scanned.select(
        id_column,
        F.size("found").cast("long").alias("n_candidates"),
        F.size(secrets).cast("long").alias("n_secrets"),
        F.transform(secrets, lambda f: F.struct(f["start"].alias("start"), f["length"].alias("length"), f["score"].alias("score"))).alias("secrets"),
    )
