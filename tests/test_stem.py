from taskweave.functions.stem import porter_stem, stem_prefix

# Word pairs printed as examples in Porter's 1980 paper, step by step.
PAPER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "valenci": "valenc", "digitizer": "digit", "conformabli": "conform",
    "radicalli": "radic", "differentli": "differ", "vileli": "vile", "analogousli": "analog",
    "vietnamization": "vietnam", "predication": "predic", "operator": "oper", "feudalism": "feudal",
    "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous", "formaliti": "formal",
    "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form",
    "formalize": "formal", "electriciti": "electr", "electrical": "electr", "hopeful": "hope",
    "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
    "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens",
    "irritant": "irrit", "replacement": "replac", "adjustment": "adjust", "dependent": "depend",
    "adoption": "adopt", "homologou": "homolog", "communism": "commun", "activate": "activ",
    "angulariti": "angular", "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
}


def test_paper_examples():
    wrong = {w: (porter_stem(w), s) for w, s in PAPER_EXAMPLES.items() if porter_stem(w) != s}
    assert wrong == {}


def test_inflections_share_a_stem():
    assert porter_stem("gardens") == porter_stem("garden") == porter_stem("gardening") == "garden"


def test_short_and_non_ascii_words_pass_through():
    assert porter_stem("is") == "is"
    assert porter_stem("日程") == "日程"
    assert porter_stem("2024") == "2024"


def test_words_begin_with_the_prefix_of_their_stem():
    endings = ["", "s", "es", "ed", "ing", "y", "ly", "ably", "ibly", "ability", "ibility", "ality", "ivity", "ational", "ation", "ator", "ization",
               "izer", "ization", "ency", "ancy", "ently", "ously", "ousness", "fulness", "iveness", "icate", "ative", "alize", "icity", "ical",
               "ness", "ement", "ment", "ies", "sses", "eed", "logy", "ated", "bling", "izing", "ied", "tional", "ionally"]
    roots = ["", "a", "b", "be", "sens", "poss", "rel", "compar", "organ", "hop", "tann", "fizz", "troubl", "conflat", "s", "ya", "toy", "vi"]
    words = {root + first + second for root in roots for first in endings for second in endings}
    assert [w for w in words if not w.startswith(stem_prefix(porter_stem(w)))] == []
