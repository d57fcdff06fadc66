"""Pure-Python reference implementation used to verify the distributed Merkle manifest."""

import collections
import hashlib
import itertools

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

Audited = collections.namedtuple(
    "Audited", "doc_id leaf subroot root proof_sha256 folded_root verified"
)


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        )
    )


def build_merkle_tree(digests, fan_out):
    """Return the root hash and each digest's inclusion proof (its left and right siblings at every level)."""
    proofs, positions = [[] for _ in digests], range(len(digests))
    while len(digests) > 1:
        chunks = [
            digests[start : start + fan_out]
            for start in range(0, len(digests), fan_out)
        ]
        for proof, (chunk_index, offset) in zip(
            proofs, (divmod(position, fan_out) for position in positions)
        ):
            proof.append(
                (
                    "".join(chunks[chunk_index][:offset]),
                    "".join(chunks[chunk_index][offset + 1 :]),
                )
            )
        digests, positions = [sha256(*chunk) for chunk in chunks], [
            position // fan_out for position in positions
        ]
    return digests[0], proofs


def compute_expected_audit(rows, modify_row=lambda row: row, fan_out=16):
    """Yield the expected result of auditing each ``modify_row(row)`` against a manifest of the original rows."""

    def sort_key(row):
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in itertools.groupby(
            sorted(rows, key=sort_key), lambda row: row["source"]
        )
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, group)), fan_out) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    for group, (subroot, leaf_proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        for row, leaf_proof in zip(group, leaf_proofs):
            digest = leaf_of(modify_row(row))
            for left, right in leaf_proof + subroot_proof:
                digest = sha256(left, digest, right)
            proof_hash = sha256(*itertools.chain(*leaf_proof, *subroot_proof))
            yield Audited(
                row["doc_id"],
                leaf_of(row),
                subroot,
                root,
                proof_hash,
                digest,
                digest == root,
            )
