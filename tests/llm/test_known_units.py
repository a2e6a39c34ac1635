import numpy as np
import pyarrow as pa
import pytest

from claimlake.llm.token_files import KnownUnits, _tokenizer, packed_ids, read_tokenizer, slices_by_ids, unpacked_ids

BATCHES = [["a", " bc", " déf", "\n\n"], [" bc", " ghi", "", "a"], [], ["  ", " ghi", " jklmno", " déf"]]


@pytest.mark.parametrize("most_bytes", [0, 150, 1 << 20])
def test_ids_do_not_depend_on_what_is_remembered(most_bytes):
    content = read_tokenizer()
    known = KnownUnits(content, most_bytes)
    for units in BATCHES:
        want = [_tokenizer(content).encode(u, add_special_tokens=False).ids for u in units]
        assert known.encode(pa.array(units, pa.string())).to_pylist() == want
        assert known.units.nbytes + known.lists.nbytes <= max(most_bytes, 16)


@pytest.mark.parametrize("kind", ["<u2", "<u4"])
def test_slices_hold_every_document_once(kind):
    lists = [[1, 2], [], [3] * 9, [4], [5, 6], []]
    packed = packed_ids(np.array(sum(lists, [])), np.array([len(ids) for ids in lists]), kind)
    batch = pa.RecordBatch.from_arrays([packed], ["ids"])
    parts = []
    for part in slices_by_ids(batch, most=8):
        ids, sizes = unpacked_ids(part["ids"], kind)
        parts.append([found.tolist() for found in np.split(ids, np.cumsum(sizes)[:-1])])
    assert sum(parts, []) == lists and len(parts) > 1
    assert list(slices_by_ids(batch.slice(0, 0))) == []
