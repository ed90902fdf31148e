"""Personal data in whole texts, with a classifier learned from weak labelers.

Strict rules find e-mail addresses, IP addresses, card numbers (Luhn) and phone numbers.
Looser forms are candidates: spelled-out addresses, phone numbers without a plus, card
numbers with a wrong check digit, IPv6 addresses. Four labelers vote on every span or
abstain: the rules, a gazetteer of words that announce or deny the kind, the characters
around the span, and its format. Strict spans are known to be true, and numbers that are
denied or fail their check digit are probably false. From there expectation-maximisation
over the counts of all vote patterns estimates how reliable each labeler is, and a logistic
classifier of the votes, kind and form, fitted to the result, decides which candidates are
personal data. Strict spans always stay.

Vote patterns are few (at most 4 kinds x 3**4 votes x 2 forms), so only their counts reach
the driver. Null texts are empty and have no spans; very long texts are read whole; repeated
rows are treated alike; an empty table gives an empty table. Positions are code points, ends
exclusive.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_root

KINDS = ("email", "ip", "card", "phone")
#: Characters of an address before the @ sign.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A number's first digit is never preceded by a digit, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE = {
    "email": re.compile(r"(?<![\w.-])[A-Za-z0-9._%+-]{1,64}(?: ?[\[(]at[\])] ?| at )[A-Za-z0-9-]{1,63}"
                        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[A-Za-z0-9-]{1,63}){1,4}"),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"),
    "phone": re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
}
#: The part of a spelled-out address that is rarest in other text; without it the slow rule finds nothing.
SPELLED = re.compile(r"(?:[\[(]at[\])] ?| at )[A-Za-z0-9-]{1,63}(?: ?[\[(]dot[\])] ?| dot |\.)[A-Za-z0-9-]")
#: Words near a span that announce its kind, and words that speak against personal data.
ANNOUNCE = {
    "email": ("mail", "e-mail", "email", "contact", "write", "courriel", "correo", "kontakt"),
    "ip": ("ip", "address", "server", "host", "login", "client", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "debit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "cell", "fax", "telefon", "mobil"),
}
DENY = ("order", "invoice", "version", "isbn", "issn", "serial", "sku", "token", "hash", "tracking", "ref", "build")
NEAR = 40
#: Candidates are personal data from this probability on: masking one too many costs less than a leak.
LIKELY = 0.5


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number checks the others."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) by the strict rules, leftmost first and without overlap by kind."""
    found, last, before = [], 0, 0
    at = text.find("@")
    while at >= 0:
        if at >= last:
            ahead = text[max(last, before): at]
            start = at - (len(ahead) - len(ahead.rstrip(LOCAL)))
            match = DOMAIN.match(text, at + 1) if start < at else None
            if match:
                found.append((0, start, match.end()))
                last = match.end()
        before = at + 1
        at = text.find("@", at + 1)
    for match in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match[0].split(".")):
            found.append((1, *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((3, *match.span()))
    return found


def loose_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further candidates that overlap no strict span."""
    found = [(KINDS.index(kind), *match.span()) for kind, rule in LOOSE.items()
             if kind != "email" or "at" in text and SPELLED.search(text) for match in rule.finditer(text)]
    found += [(2, *match.span()) for match in CARD.finditer(text)
              if match.end() - match.start() >= 16
              and 16 <= len(match[0].replace(" ", "").replace("-", "")) <= 19]
    taken = sorted((a, b) for _, a, b in strict)
    kept, end = [], 0
    starts = [a for a, _ in taken]
    for kind, a, b in sorted(found, key=lambda x: (x[1], -x[2])):
        i = int(np.searchsorted(starts, b))
        if a >= end and not any(y > a for _, y in taken[max(0, i - 4): i]):
            kept.append((kind, a, b))
            end = b
    return kept


def votes(text: str, kind: int, start: int, end: int, strict: bool) -> str:
    """The vote pattern of a span.

    Its kind, the labelers' votes (+ for, - against, 0 for none), and whether it is written
    in groups or brackets (g) or plainly (p).
    """
    name, span = KINDS[kind], text[start:end]
    near = re.findall(r"[a-z-]+", text[max(0, start - NEAR): start].lower())
    told = next(("+" if w in ANNOUNCE[name] else "-" for w in reversed(near) if w in ANNOUNCE[name] or w in DENY), "0")
    edges = text[max(0, start - 1): start] + text[end: end + 1]
    around = "-" if any(c.isalnum() or c in "\"'=/_#" for c in edges) else "+"
    grouped = any(c in span for c in ("[(" if name == "email" else " -("))
    rule = "+" if strict else "0"
    if name == "card":
        rule = "+" if strict else "-"
        form = "+" if span[0] in "3456" else "-"
    elif name == "phone":
        form = "+" if re.search(r"[0-9]{3}[ .-][0-9]{4}$", span) else "0"
    elif name == "email":
        if not strict and not grouped and "dot" not in span:
            rule = "-"                          # "look at example.com"
        form = "+" if re.search(r"(?:\.|dot[\])]? ?)(?:com|org|net|edu|gov|info|io|[a-z]{2})$", span) else "-"
    else:
        form = "0" if ":" in span else "+"
    return f"{kind}{rule}{told}{around}{form}{'g' if grouped else 'p'}"


def learn_patterns(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that spans with a vote pattern are personal data, from the patterns' counts.

    Expectation-maximisation alternates between each pattern's probability and each
    labeler's rates of voting + and - on true and false spans; no vote is no evidence. Each
    kind has its own share of true ones among candidates that nothing speaks against. A logistic classifier on votes, kind and form
    is then fitted to the probabilities.
    """
    if not counts:
        return {}
    names = sorted(counts)
    weight = np.array([counts[n] for n in names], float)
    kinds = np.array([int(n[0]) for n in names])
    cast = np.array([["+-0".index(v) for v in n[1:5]] for n in names])           # 0 for, 1 against, 2 none
    strict = cast[:, 0] == 0
    doubt = np.where((cast[:, 0] == 1) | (cast[:, 1] == 1), -3.0, 0.0)          # log odds before any vote
    undoubted = np.where(strict | (doubt < 0), 0.0, weight)
    chance = np.where(strict, 1.0, 1 / (1 + np.exp(-doubt)))
    for _ in range(rounds):
        true, false = (np.bincount(kinds, undoubted * side, len(KINDS)) + 2 for side in (chance, 1 - chance))
        odds = np.where(doubt < 0, doubt, np.log(true / false)[kinds])
        for labeler in range(cast.shape[1]):
            rates = np.array([[8.0, 2.0, 0.0], [2.0, 8.0, 0.0]])                # labelers beat chance
            for side, share in enumerate((chance, 1 - chance)):
                rates[side] += np.bincount(cast[:, labeler], weight * share, 3)
            rates = rates[:, :2] / rates[:, :2].sum(1, keepdims=True)
            odds += np.append(np.log(rates[0] / rates[1]), 0)[cast[:, labeler]]
        chance = np.where(strict, 1.0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    rows = np.concatenate([np.eye(3)[cast].reshape(len(names), -1), np.eye(len(KINDS))[kinds],
                           np.array([[n[5] == "g"] for n in names])], 1)
    line, share = np.zeros(rows.shape[1]), np.sqrt(weight) / np.sqrt(weight).sum()
    for _ in range(100):                        # Newton steps; frequent patterns weigh more
        said = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        curve = (rows * (share * said * (1 - said))[:, None]).T @ rows + 1e-3 * np.eye(len(line))
        line += np.clip(np.linalg.solve(curve, rows.T @ (share * (chance - said)) - 1e-3 * line), -1, 1)
    return dict(zip(names, 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))))


def candidate_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's strict and loose spans (id, strict, loose) with their vote patterns."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.string())]))

    def found(batches):
        for batch in batches:
            groups = ([], [])
            for text in batch.column("text").to_pylist():
                sure = strict_spans(text or "")
                for out, spans in zip(groups, (sure, loose_spans(text or "", sure))):
                    out.append([{"kind": KINDS[k], "start": a, "end": b, "votes": votes(text, k, a, b, spans is sure)}
                                for k, a, b in sorted(spans)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(spans, span) for spans in groups)], ["id", "strict", "loose"])

    kind = rows.schema["id"].dataType.simpleString()
    item = "array<struct<kind: string, start: bigint, end: bigint, votes: string>>"
    return rows.mapInArrow(found, f"id {kind}, strict {item}, loose {item}")


def accepted_patterns(found: DataFrame) -> set[str]:
    """Vote patterns that the classifier, fitted on the spans of all documents, accepts."""
    counted = (found.select(F.explode(F.concat("strict.votes", "loose.votes")).alias("votes"))
               .groupBy("votes").count().collect())
    chances = learn_patterns({r["votes"]: r["count"] for r in counted})
    return {name for name, chance in chances.items() if chance >= LIKELY}


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's strict spans and those that the classifier adds.

    Returns id, strict and added: arrays of (kind, start, end) ordered by kind and start.
    Texts are read once; their spans are kept while the classifier learns from them.
    """
    work_root(docs.sparkSession)
    found = candidate_spans(docs, id_col, text_col).checkpoint()
    accepted = sorted(accepted_patterns(found))

    def plain(spans):
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                     s["end"].alias("end")))

    return found.select(F.col("id").alias(id_col), plain(F.col("strict")).alias("strict"),
                        plain(F.filter("loose", lambda s: s["votes"].isin(accepted))).alias("added"))


def spans_of(text: str, accepted: set[str]) -> tuple[list, list]:
    """Strict spans of a text, and the loose ones whose vote pattern is accepted."""
    strict = strict_spans(text)
    return strict, [s for s in loose_spans(text, strict) if votes(text, *s, False) in accepted] if accepted else []


def masked(text: str, accepted: set[str]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans merge."""
    parts, end = [], 0
    for a, b, kind in sorted((a, b, k) for group in spans_of(text, accepted) for k, a, b in group):
        if a >= end:
            parts += [text[end:a], f"[{KINDS[kind].upper()}]"]
        end = max(end, b)
    return "".join(parts) + text[end:]


def mask_personal_data(docs: DataFrame, text_col: str = "text", chars_col: str | None = None) -> DataFrame:
    """Replace personal data in all texts; other columns stay, ``chars_col`` gets the new length."""
    accepted = accepted_patterns(candidate_spans(docs, text_col, text_col))

    def clean(batches):
        for batch in batches:
            texts = [t and masked(t, accepted) for t in batch.column(text_col).to_pylist()]
            at = batch.schema.get_field_index(text_col)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    done = docs.mapInArrow(clean, docs.schema)
    return done.withColumn(chars_col, F.length(text_col).cast(docs.schema[chars_col].dataType)) if chars_col else done
