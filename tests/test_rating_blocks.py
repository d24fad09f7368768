import numpy as np
import pyarrow as pa

from cinelake.operators import rating_blocks
from tests.support import assert_same_rows


def test_rating_packing_is_compact_and_lossless(monkeypatch):
    monkeypatch.setattr(rating_blocks, "_BUNDLED_RATINGS", 4000)
    rng = np.random.default_rng(0)
    ids = [-(2**63), -1, 0, 7, 2**40, 2**63 - 1]
    ratings = pa.table(
        {
            "user_id": rng.choice(ids, 6000),
            "movie_id": rng.choice(ids, 6000),
            "user_shard": rng.integers(0, 2, 6000, np.int32),
            "movie_shard": np.zeros(6000, np.int32),
            "rating": rng.choice([0.5, 3.3, 5], 6000),
            "cell": rng.integers(0, 2, 6000, np.int32),
        }
    )
    packed = pa.Table.from_batches(
        rating_blocks._pack_ratings(ratings.to_batches(1000))
    )
    assert len(packed) == 4 and packed.nbytes < ratings.nbytes / 6
    assert_same_rows(
        rating_blocks._unpack_ratings(packed).to_pylist(), ratings.to_pylist()
    )
