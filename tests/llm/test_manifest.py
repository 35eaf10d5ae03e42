from hashlib import sha256

import pytest

from rowgate.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def beside(nodes, at):
    found = []
    while len(nodes) > 1:
        begin = at - at % 3
        found += [n for i, n in enumerate(nodes[begin : begin + 3], begin) if i != at]
        nodes, at = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return found


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def brute_force(rows):
    """For each row: leaf, root of its group, root and the digests of its proof."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    leaves = {name: [leaf(r) for r in sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))] for name in names}
    roots = [top(leaves[name]) for name in names]
    return sorted(
        (digest, roots[g], top(roots), "".join(beside(leaves[name], i) + beside(roots, g)))
        for g, name in enumerate(names) for i, digest in enumerate(leaves[name])
    )


@pytest.mark.parametrize("block", [3, 9])
def test_proofs_against_one_tree(spark, block):
    rows = [(i, "big", "en", i, f"text\n{i}") for i in range(40)]
    rows += [(100 + i, f"s{i % 11}", None, None, None if i % 5 else "ü\n") for i in range(30)]
    # Odd rows: null and empty groups, null and large keys, a repeated key, a row loaded twice.
    rows += [(200, None, "en", 1, "a"), (201, "", "en", 1, ""), (None, "big", "en", 1, "a\nb"), (2**60 + 1, "big", "en", 1, "c")]
    rows += [(5, "big", "de", 1, "other"), (6, "s1", "de", 1, "d"), (6, "s1", "de", 1, "d"), (300, "\U0001f600", "en", 1, "e"), (301, "￮", "en", 1, "f")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, digest string")
    received = df.withColumn("copy", manifest.F.replace("text", manifest.F.lit("\n"), manifest.F.lit("")))
    found = manifest.prove_rows(received, received={"text": "copy"}, superblock=block).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof.replace(".", "").replace(" ", "")) for r in found) == brute_force(rows)
    assert sorted(map(str, (r.doc_id for r in found))) == sorted(map(str, (r[0] for r in rows)))
    own = {leaf(r): r for r in rows}
    for r in found:
        assert manifest.fold(r.leaf, r.proof) == r.root
        row = own[r.leaf]
        assert r.verified == ("\n" not in (row[4] or "")) == (r.folded_root == r.root)
        assert r.folded_root == manifest.fold(leaf((*row[:4], row[4] and row[4].replace("\n", ""))), r.proof)


def test_small_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert manifest.prove_rows(spark.createDataFrame([], schema)).count() == 0
    row = (1, None, None, None, None)
    only = manifest.prove_rows(spark.createDataFrame([row], schema)).first()
    assert (only.leaf, only.root, only.proof, only.verified) == (leaf(row), leaf(row), "", True)
