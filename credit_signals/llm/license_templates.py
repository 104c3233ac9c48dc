"""Text templates for detecting common licence notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice template. Matching documents are tagged with ``label``.

    If ``key_phrases`` is set, the text may match approximately as long as every key phrase appears verbatim.
    Otherwise the full text is required as a single phrase.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Generic phrases that identify a licence family anywhere in a document.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

_GNU_GRANT = "under the terms of the GNU General Public License as published by the Free Software Foundation, either"

# Names and opening sentences of public licences, labelled with the SPDX identifier where the wording is unambiguous.
LICENSE_NOTICES = (
    LicenseTemplate(
        "agpl",
        "the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    LicenseTemplate(
        "apache-2.0", "under the Apache License, Version 2.0", ("Apache License", "2.0")
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    LicenseTemplate(
        "epl", "the terms of the Eclipse Public License", ("Eclipse Public License",)
    ),
    LicenseTemplate(
        "gfdl", "the GNU Free Documentation License", ("Free Documentation License",)
    ),
    LicenseTemplate(
        "gpl-2.0",
        "the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        f"{_GNU_GRANT} version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        f"{_GNU_GRANT} version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("for any purpose", "with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "lgpl",
        "the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    LicenseTemplate("mit", "the MIT License", ("MIT License",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        ("is hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
