from ferry.sources.jdbc import range_predicates


def test_range_predicates_are_inclusive_and_cover_null_keys():
    preds = range_predicates("Id", [(0, None, None), (1, 1, 865), (2, 866, 1844)])
    assert preds == ['"Id" IS NULL', '"Id" BETWEEN 1 AND 865', '"Id" BETWEEN 866 AND 1844']
