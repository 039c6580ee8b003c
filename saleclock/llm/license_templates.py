"""License names and notice templates used as labelled training data for the license classifier."""

# Common names of the licenses in each family, without version numbers.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "MIT", "the Expat License"),
    "Apache": ("the Apache License", "the Apache Software License", "Apache"),
    "BSD": ("the BSD License", "a BSD-style license", "BSD-3-Clause", "BSD-2-Clause"),
    "ISC": ("the ISC License", "ISC"),
    "MPL": ("the Mozilla Public License", "MPL"),
    "GPL": ("the GNU General Public License", "the GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "LGPL"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL"),
    "CC-BY": ("CC BY", "a Creative Commons Attribution License"),
    "CC-BY-SA": ("CC BY-SA", "a Creative Commons Attribution-ShareAlike License"),
    "CC-BY-ND": ("CC BY-ND", "a Creative Commons Attribution-NoDerivatives License"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    "public-domain": (
        "CC0",
        "the Unlicense",
        "the Creative Commons Public Domain Dedication",
    ),
}

# License grant sentences, with a placeholder for the license name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Published under {}.",
    "This work is licensed under {}.",
    "Text is available under {}.",
    "This project is licensed under the terms of {}.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
)

# Characteristic sentences from the license texts and their standard notices.
LICENSE_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "Apache": (
        "you may not use this file except in compliance with the License",
        "Licensed to the Apache Software Foundation under one or more contributor license"
        " agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "GPL": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License",
        "You should have received a copy of the GNU General Public License",
    ),
    "LGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
        " License",
        "You should have received a copy of the GNU Lesser General Public License",
    ),
    "AGPL": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public"
        " License",
        "You should have received a copy of the GNU Affero General Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
}

# Sentences that use license vocabulary without granting or reserving any rights.
HARD_NEGATIVES = (
    "She studied at MIT and later taught there.",
    "Er kommt mit der Bahn und mit dem Rad.",
    "The Apache web server is running.",
    "Apache Spark is a software project.",
    "He lost his driving license.",
    "The bar is licensed to serve wine.",
    "The park is open to the general public, free of charge.",
    "The prisoner was released under supervision.",
    "The novel was published under a pen name.",
    "All seats are reserved.",
    "All people have equal rights.",
    "The GNU compiler also runs on BSD.",
    "Mozilla released a new version.",
    "Send a copy by mail and cc the whole list.",
    "This work is creative.",
    "The domain is open to the public.",
)

TEMPLATES = tuple(
    [
        (family, grant.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for grant in GRANT_TEMPLATES
    ]
    + [(family, text) for family, texts in LICENSE_TEXTS.items() for text in texts]
)
