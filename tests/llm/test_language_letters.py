from cuspide.llm.language_id import _has_letter


def test_number_forms_are_not_letters():
    assert not any(map(_has_letter, ["", "½ ²", "Ⅷ 12", "_ -", "٣"]))
    assert all(map(_has_letter, ["½ a", "é", "字"]))
