"""The operators in their most direct form, on texts in memory, to check the real ones by."""

import hashlib
import re
import string
from collections import defaultdict
from itertools import combinations, groupby
from os.path import commonprefix

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _find_spans(text, rules):
    found = [
        (match.start(), place, kind, match.end())
        for place, (kind, pattern, passes) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if passes(match)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secret_spans(text):
    rules = [
        (
            "assign",
            "(?i)" + SECRET_ASSIGNMENT_PATTERN,
            lambda match: len(match[2]) >= 6,
        ),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
    ]
    return _find_spans(text, rules)


def find_pii_spans(text):
    def digits(match):
        return re.sub(r"\D", "", match[0])

    def is_card(match):
        weighted = "".join(
            str(int(d) << at % 2) for at, d in enumerate(reversed(digits(match)))
        )
        return 14 <= len(digits(match)) <= 19 and sum(map(int, weighted)) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"\d+(\.\d+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        ("card", r"\d([ -]?\d)+", is_card),
        ("phone", r"\+\d[ ().0-9-]+\d", lambda match: 10 <= len(digits(match)) <= 15),
    ]
    return _find_spans(text, rules)


def shingles(text, length=5):
    words = re.findall(WORD_PATTERN, (text or "").translate(LOWER))
    starts = range(max(len(words) - length, 0) + 1) if words else ()
    return {tuple(words[start : start + length]) for start in starts}


def label_connected_components(n_nodes, links):
    labels = list(range(n_nodes))
    for pair in links:
        low, high = sorted(labels[node] for node in pair)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def near_duplicate_groups(texts, percent=80, length=5):
    sets = [shingles(text, length) for text in texts]
    links = [
        (one, other)
        for (one, a), (other, b) in combinations(enumerate(sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)
    ]
    return label_connected_components(len(texts), links)


def compute_contamination(text, items, window=10):
    """A text's number of words, the positions of its hit words, and the items that hit."""

    def words_of(content):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").translate(LOWER)
        )

    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        size = min(window, len(item))
        windows = {
            tuple(item[at : at + size]) for at in range(len(item) - size + 1) if size
        }
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(item_id)
    return len(words), sorted(hit), sorted(found - {None})


def extract_letter_runs(text):
    """The runs of Latin-1 letters, with A-Z lower-cased."""
    return re.findall("[a-z\xc0-\xff]+", (text or "").translate(LOWER))


def are_one_edit_apart(one, other):
    if abs(len(one) - len(other)) > 1 or one == other:
        return False
    same = len(commonprefix([one, other]))
    one, other = one[same:], other[same:]
    return (
        one[1:] == other
        or one == other[1:]
        or (len(one) == len(other) and one[1:] == other[1:])
    )


def spelling_groups(counts, min_ratio=5):
    """The rows of ``group_spellings``, by holding every word against every other."""
    near = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=word)
        forms[word] = best if counts[best] >= min_ratio * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return [
        (word, form, root(word), counts[word], len(near[word]), counts.get(form))
        for word, form in forms.items()
    ]


def group_conversation_turns(rows):
    """Rows of conv_id, turn, role and text as each conversation's pairs of role and text."""
    ordered = sorted(
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    )
    return {
        key: tuple(row[3:] for row in own)
        for key, own in groupby(ordered, lambda r: r[0])
    }


def trie_nodes(turns_by_id):
    """The rows of ``trie_summary``, from a dictionary of every prefix."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(turns_by_id.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])

    def subtree(node):
        return [node, *(below for child in children[node] for below in subtree(child))]

    return [
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[below] for below in subtree(node)),
            sum(
                (len(members[n]) - 1) * len(n[-1][1].encode().split())
                for n in subtree(node)
                if n
            ),
            sha256(",".join(str(each) for each in ids if turns_by_id[each] == node)),
        )
        for node, ids in members.items()
    ]


def mix_targets(sizes, weights, epochs=1.5, max_copies=2):
    """Each source's target, by sharing out the excess again and again."""
    full = {}
    while rest := [
        source for source in sizes if source not in full and weights.get(source)
    ]:
        left = epochs * sum(sizes.values()) - sum(full.values())
        shares = {
            source: left * weights[source] / sum(map(weights.get, rest))
            for source in rest
        }
        over = {
            s: max_copies * sizes[s] for s in rest if shares[s] > max_copies * sizes[s]
        }
        full |= over or shares
    return {source: full.get(source, 0) for source in sizes}
