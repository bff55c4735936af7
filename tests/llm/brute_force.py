"""Brute-force reference implementations of the corpus operators, for small inputs. ``texts`` maps id to text."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import xxhash


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def duplicate_byte_masks(texts, window_size):
    """Return a mask per document marking the bytes covered by a window that also occurs earlier in the corpus."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        masks[doc_id] = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            window = data[start : start + window_size]
            if window in seen:
                masks[doc_id][start : start + window_size] = True
            seen.add(window)
    return masks


def mask_to_spans(mask):
    return [
        tuple(span)
        for span in np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ]


def remove_masked_bytes(text, mask):
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


def fingerprint(text, shingle_words=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = [" ".join(words[start : start + shingle_words]) for start in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def hamming_components(fingerprints, radius):
    ids = list(fingerprints)
    values = np.array(list(fingerprints.values()), np.uint64)
    neighbours = (
        (a, np.flatnonzero(np.bitwise_count(values ^ value) <= radius))
        for a, value in zip(ids, values)
    )
    return connected_components(
        ids, [(a, ids[i]) for a, indices in neighbours for i in indices]
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def find_duplicate_lines(texts, max_edits):
    """Return ``(doc_id, line_no, match_doc_id, match_line_no, distance)`` rows by comparing each line with all earlier ones."""
    first_seen, duplicates = {}, []
    for doc_id in sorted(texts):
        for line_no, line in enumerate((texts[doc_id] or "").split("\n")):
            if line in first_seen:
                duplicates.append((doc_id, line_no, *first_seen[line], 0))
            elif line.strip(" \t\v\f\r"):
                candidates = (
                    other
                    for other in first_seen
                    if abs(len(other) - len(line)) <= max_edits
                )
                distances = (
                    (*first_seen[other], edit_distance(line, other))
                    for other in candidates
                )
                if match := next(
                    (match for match in distances if match[2] <= max_edits), None
                ):
                    duplicates.append((doc_id, line_no, *match))
                first_seen[line] = doc_id, line_no
    return duplicates


def nearest_neighbours(vectors, query_ids, k):
    """Return each query's top-k ``(query_id, rank, vec_id, score)`` rows. Vectors must be valid and of equal dimension."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != query_id][:k]
        neighbours += [
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(order, 1)
        ]
    return neighbours


def merkle_leaf(row):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def merkle_tree(nodes, arity):
    """Build the tree level by level and return the root and each leaf's witness of ``(before, after)`` siblings."""
    witnesses, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for witness, position in zip(witnesses, positions):
            start = position - position % arity
            witness.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            sha256("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], witnesses


def merkle_manifest(rows, arity=3):
    """Return ``(doc_id, source, position, leaf, subroot, root, witness)`` for rows that start with an id and a source."""
    leaves = [(row[1], row[0], merkle_leaf(row)) for row in rows]
    leaves.sort(
        key=lambda x: (
            x[0] is not None,
            (x[0] or "").encode(),
            x[1] is not None,
            x[1] or 0,
            x[2],
        )
    )
    source_groups = [
        list(group) for _, group in groupby(leaves, key=lambda leaf: leaf[0])
    ]
    subtrees = [
        merkle_tree([leaf for *_, leaf in group], arity) for group in source_groups
    ]
    root, subroot_witnesses = merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (
            doc_id,
            source,
            position,
            leaf,
            subroot,
            root,
            leaf_witnesses[position] + subroot_witness,
        )
        for group, (subroot, leaf_witnesses), subroot_witness in zip(
            source_groups, subtrees, subroot_witnesses
        )
        for position, (source, doc_id, leaf) in enumerate(group)
    ]


def hash_word_ngrams(text, min_n, max_n, n_buckets):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    spans = (
        (start, start + n)
        for start in range(len(words))
        for n in range(min_n, max_n + 1)
    )
    return [
        zlib.crc32(" ".join(words[start:stop]).encode()) % n_buckets
        for start, stop in spans
        if stop <= len(words)
    ]


def resampled(rows, target_texts, percent, features, min_words, seed):
    """Run importance resampling on (id, text) pairs and return ``(doc_id, n_words, n_features, weight, score, rank)`` rows."""
    doc_buckets = [hash_word_ngrams(text, *features) for _, text in rows]
    source_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_word_ngrams(text, *features)
    )
    totals = source_counts.total() + features[2], target_counts.total() + features[2]
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((source_counts[b] + 1) * totals[1])
            )
        )
        for b in source_counts
    }
    scored_rows = []
    for (doc_id, text), buckets in zip(rows, doc_buckets):
        weight = sum(map(log_ratios.get, buckets))
        uniform = (int(sha256(f"{seed}:{doc_id}")[:8], 16) + 0.5) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        scored_rows.append(
            [
                doc_id,
                len(hash_word_ngrams(text, 1, 1, 1)),
                len(buckets),
                weight,
                score,
                None,
            ]
        )
    eligible = [
        row for row in scored_rows if row[0] is not None and row[1] >= min_words
    ]
    eligible.sort(key=lambda row: (-row[4], row[0], row[1]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[5] = rank
    return list(map(tuple, scored_rows))


def cosine_components(ids, matrix, labels, threshold):
    """Return ``(vec_id, n_links, component_id)`` rows from all-pairs cosine similarity. Vectors must be valid."""
    matrix = np.array(matrix, float)
    labels = np.array(labels)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(adjacency)))]
    )
    return sorted(
        (vec_id, int(degree), components[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )
