"""Translates Perl-style regular expressions to the Java regex syntax that Spark uses."""

import re

# Java names of the POSIX character classes.
_JAVA_CLASS_NAMES = "Alnum Alpha ASCII Blank Cntrl Digit Graph Lower Print Punct Space Upper XDigit".split()
POSIX_CLASSES = {name.lower(): name for name in _JAVA_CLASS_NAMES} | {"word": "IsWord"}
# Escapes with a fixed translation. \K is dropped because it only moves the match start, which a search does not report.
CHAR_CLASS_ESCAPES = {r"\b": r"\x08", r"\E": "", r"\8": "8", r"\9": "9"}
TOP_LEVEL_ESCAPES = {r"\N": r"[^\n]", r"\E": "", r"\K": ""}
# Java accepts backreferences to missing group numbers and dangling {n} quantifiers, so substitute patterns it rejects.
INVALID_BACKREFERENCE = r"\k<referenced>"
DANGLING_QUANTIFIER = "(*)"

_QUANTIFIER_PATTERN = r"\{(?:\d+,?\d*|,\d+)\}"
_ESCAPE_PATTERN = rf"""\\(?: Q.*?(?:\\E|\Z) | [pPxo]\{{[^}}]*\}} | N(?!{_QUANTIFIER_PATTERN})\{{[^}}]*\}}
                   | x[0-9A-Fa-f]{{0,2}} | [0-7]{{1,3}} | c. | . )"""
_CHAR_CLASS_TOKEN_PATTERN = re.compile(
    rf"(?P<escape>{_ESCAPE_PATTERN}) | \[:(?P<negated>\^?)(?P<posix>\w+):\] | (?P<literal>[\[\]&\#\ ])",
    re.DOTALL | re.VERBOSE,
)
_SYNTAX_TOKEN_PATTERN = re.compile(
    rf"""(?P<stray_repeat> (?: \A | [(|*+?] | \(\?[:=!>] | {_QUANTIFIER_PATTERN} ) {_QUANTIFIER_PATTERN} )
       | \(\?(?P<reset>\^?)(?P<flags>[aimsux]*)(?P<after_flags>(?:-[imsx]+)?[:)])
       | (?P<reference> \(\?P=\w+\) | \\k[<{{']\w+[>}}'] | \\g(?:\{{-?\w+\}}|-?[0-9]+) | \\[1-9][0-9]* )
       | (?P<escape>{_ESCAPE_PATTERN})
       | \[(?P<negated>\^?+)(?P<members>\]?+(?:{_ESCAPE_PATTERN}|\[:\^?\w+:\]|[^\]])*+)\]
       | (?P<comment>\(\?\#[^)]*\)) | (?P<group> \((?!\?) | \(\?P?[<'](?P<name>(?!\d)\w+)[>'] )
       | \{{,(?P<at_most>\d+)\}} | {_QUANTIFIER_PATTERN} | (?P<brace>\{{)""",
    re.DOTALL | re.VERBOSE,
)
_HEX_ESCAPE_PATTERN = re.compile(r"\\(?:x\{?|N\{U\+)([0-9A-Fa-f]*)\}?")
_OCTAL_ESCAPE_PATTERN = re.compile(r"\\(?:o\{)?([0-7]+)\}?")
_PROPERTY_ESCAPE_PATTERN = re.compile(r"\\([pP])\{(\^?)(.*)\}")


def _translate_escape(escape: str) -> str:
    """Translate an escape sequence that has the same meaning inside and outside a character class."""
    for pattern, base in (_HEX_ESCAPE_PATTERN, 16), (_OCTAL_ESCAPE_PATTERN, 8):
        if code_match := pattern.fullmatch(escape):
            return rf"\x{{{int(code_match[1] or '0', base):X}}}"
    if property_match := _PROPERTY_ESCAPE_PATTERN.fullmatch(escape):
        letter, negated, name = property_match.groups()
        prefix = "" if re.match(r"I[sn][A-Z_]|.*=", name) else "Is"
        return rf"\{letter.swapcase() if negated else letter}{{{prefix}{name}}}"
    return escape[:2] + escape[2:].upper() if escape.startswith(r"\c") else escape


def _translate_char_class_token(form: re.Match) -> str:
    if form["posix"]:
        return rf"\{'P' if form['negated'] else 'p'}{{{POSIX_CLASSES.get(form['posix'], '')}}}"
    return (
        "\\" + form[0]
        if form["literal"]
        else CHAR_CLASS_ESCAPES.get(form[0], _translate_escape(form[0]))
    )


def _translate_backreference(form: re.Match, groups: list[re.Match]) -> str:
    """Convert an absolute, relative or named backreference to a numbered one."""
    target = re.search(r"(-?\w+)\W?\Z", re.sub(r"\A\\[gk]", "", form[0]))[1]
    n_opened = sum(group.start() < form.start() for group in groups)
    if not re.fullmatch(r"-?[0-9]{1,9}", target):
        numbers = [
            number for number, group in enumerate(groups, 1) if group["name"] == target
        ]
    elif (octal := re.match(r"\\[0-7]{1,3}", form[0])) and int(target) > max(
        n_opened, 9
    ):
        return _translate_escape(octal[0]) + form[0][octal.end() :]
    else:
        number = int(target) + (n_opened + 1) * target.startswith("-")
        numbers = [number] if 0 < number <= len(groups) else []
    return (
        f"(?:{'|'.join(rf'\{number}' for number in numbers)})"
        if numbers
        else INVALID_BACKREFERENCE
    )


def _translate_flags(form: re.Match) -> str:
    """Translate inline flags. Java has no ``^`` reset, and selects ASCII classes by clearing ``U``, not setting ``a``."""
    enabled = form["flags"].replace("a", "")
    disabled = form["after_flags"][1:-1] + "U" * ("a" in form["flags"])
    disabled += "".join(
        flag for flag in "imsx" if form["reset"] and flag not in enabled
    )
    return f"(?{enabled}{'-' * bool(disabled)}{disabled}{form['after_flags'][-1]}"


def _translate_token(form: re.Match, groups: list[re.Match]) -> str:
    if form["stray_repeat"]:
        return DANGLING_QUANTIFIER
    if form["after_flags"]:
        return _translate_flags(form)
    if form["reference"]:
        return _translate_backreference(form, groups)
    if form["escape"]:
        return TOP_LEVEL_ESCAPES.get(form[0], _translate_escape(form[0]))
    if form["members"]:
        return f"[{form['negated']}{_CHAR_CLASS_TOKEN_PATTERN.sub(_translate_char_class_token, form['members'])}]"
    if form["at_most"]:
        return f"{{0,{form['at_most']}}}"
    if form["group"]:
        return "("
    return "" if form["comment"] else "\\" * bool(form["brace"]) + form[0]


def to_java_regex(keyword: str) -> str:
    """Convert a keyword pattern to the equivalent Java regex. Invalid patterns remain invalid."""
    groups = [
        token for token in _SYNTAX_TOKEN_PATTERN.finditer(keyword) if token["group"]
    ]
    return _SYNTAX_TOKEN_PATTERN.sub(
        lambda form: _translate_token(form, groups), keyword
    )
