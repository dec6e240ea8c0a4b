"""Official names and standard notice texts of common licences."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence name or notice to match in documents.

    Attributes:
        tolerance: Maximum fraction of words that may be substituted, inserted or deleted. Below
            one third, every variant still shares a word trigram with the template.
        required: Words that must match exactly to distinguish notices of related licences.
    """

    label: str
    text: str
    tolerance: float = 0.0
    required: str = ""


def _notice_template(label: str, text: str, required: str = "") -> Template:
    return Template(label, text, 0.25, required)


BASE_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd", "BSD License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} Public"
    " License as published by the Free Software Foundation"
)

NOTICES = (
    _notice_template("gpl", _GNU_NOTICE.format("GNU General"), "GNU General"),
    _notice_template("lgpl", _GNU_NOTICE.format("GNU Lesser General"), "Lesser"),
    _notice_template("agpl", _GNU_NOTICE.format("GNU Affero General"), "Affero"),
    _notice_template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        "Apache",
    ),
    _notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    _notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    _notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    _notice_template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    _notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

KNOWN_LICENSES = BASE_NAMES + OTHER_NAMES + NOTICES
