"""Plain-Python versions of the per-post features, used as test oracles."""

from __future__ import annotations

import re
import statistics

W = r"[^\W]"
PATTERNS = {
    "emoticon_count": re.compile(r":\w*:"),
    "dots_count": re.compile(r"\.\.\."),
    "n_action": re.compile(r"\*\w.*\*"),
    "mention_count": re.compile(r"@\w*"),
    "hashtag_count": re.compile(r"#\w[\w\d]*"),
    "mbti_ref_count": re.compile(r"[eiEI][snSN][tfTF][jpJP]"),
    "ennea_count": re.compile(r"\dw\d"),
    "bracket_count": re.compile(r"\[.*?\]"),
    "n_caps": re.compile(r"(?!([eiEI]?[snSN][tfTF][jpJP]|MBTI))[A-Z]{3,}"),
}


def post_features(text):
    text = text or ""
    toks = text.split()
    links = [t for t in toks if "http://" in t or "https://" in t]
    words = [t for t in toks if not ("http://" in t or "https://" in t)]
    out = {
        "n_links": len(links),
        "n_image": sum(1 for t in links if any(m in t for m in [".jpg", ".png", ".jpeg", ".gif", "img", "image"])),
        "n_video": sum(1 for t in links if "youtu" in t or "vimeo" in t),
    }
    out["n_otherlink"] = out["n_links"] - out["n_image"] - out["n_video"]
    for k, p in PATTERNS.items():
        out[k] = sum(1 for w in words if p.search(w))
    out["n_caps_char"] = sum(len(PATTERNS["n_caps"].search(w).group(0)) for w in words
                             if PATTERNS["n_caps"].search(w))
    out["n_word"] = len(words)
    out["n_char"] = len(" ".join(words))
    out["raw_char"] = len(text)
    out["raw_word"] = len(toks)
    return out


def style_profile(texts):
    feats = [post_features(t) for t in texts]
    n = len(feats)
    s = {k: sum(f[k] for f in feats) for k in feats[0]}
    prof = {"n_posts": n}
    for k in ["emoticon_count", "dots_count", "n_action", "n_caps", "n_caps_char", "n_char", "n_word"]:
        prof[k] = s[k] * 50 / n
    if s["n_word"] > 0:
        prof["word_cap_ratio"] = s["n_caps"] / s["n_word"]
        prof["char_cap_ratio"] = s["n_caps_char"] / s["n_char"] if s["n_char"] else 0.0
        prof["med_char"] = float(statistics.median(f["raw_char"] for f in feats))
        prof["med_word"] = float(statistics.median(f["raw_word"] for f in feats))
        prof["word_char_ratio"] = prof["med_char"] / prof["med_word"] if prof["med_word"] else 0.0
    else:
        for k in ["word_cap_ratio", "char_cap_ratio", "med_char", "med_word", "word_char_ratio"]:
            prof[k] = 0.0
    return prof
