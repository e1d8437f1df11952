"""Official notices of licences give exactly their own names."""

from lagscope.llm.licences import recognise

BSD = """Copyright (c) 2020, The Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
FREE = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as
published by the Free Software Foundation{} either version {} of the
License, or (at your option) any later version.

This {} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY."""
PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted{}

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES."""
CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."

NOTICES = {
    "SPDX-License-Identifier: MIT": ["MIT"],
    "// SPDX-License-Identifier: (Apache-2.0 OR MIT) AND BSD-3-Clause\nint main;": ["Apache-2.0", "MIT", "BSD-3-Clause"],
    "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */": ["GPL-2.0"],
    "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA"],
    BSD: ["BSD-2-Clause"],
    BSD + "3. Neither the name of the copyright holder nor the names of its contributors\n   may be used to endorse or promote products derived from this software.": ["BSD-3-Clause"],
    BSD + "3. All advertising materials mentioning features or use of this software must\n   display the following acknowledgement.\n4. Neither the name of the holder may be used to endorse or promote products.": ["BSD-4-Clause"],
    "Copyright 2020 A\n\nLicensed under the Apache License, Version 2.0. All rights reserved.": ["Apache-2.0"],
    FREE.format("program", ":", "", ",", 3, "program"): ["GPL-3.0"],
    FREE.format("program", ";", "", ";", 2, "program"): ["GPL-2.0"],
    FREE.format("program", ":", "Affero ", ",", 3, "program"): ["AGPL-3.0"],
    FREE.format("library", ";", "Lesser ", ";", "2.1", "library"): ["LGPL-2.1"],
    FREE.format("program", ":", "Lesser ", ",", 3, "program"): ["LGPL-3.0"],
    PERMISSION.format(", provided that the above\ncopyright notice and this permission notice appear in all copies."): ["ISC"],
    PERMISSION.format("."): ["0BSD"],
    "Permission to use, copy, modify, and distribute this software and its documentation\nfor any purpose, without fee, and without a written agreement is hereby granted,\nprovided that the above copyright notice appears in all copies.": ["PostgreSQL"],
    "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.": ["Unlicense"],
    "This software is provided 'as-is', without any express or implied\nwarranty.\n\nPermission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:": ["Zlib"],
    "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License v. 2.0 which is available at\nhttp://www.eclipse.org/legal/epl-2.0.": ["EPL-2.0"],
    "This program and the accompanying materials are made available under the terms of\nthe Eclipse Public License v1.0 which accompanies this distribution.": ["EPL-1.0"],
    "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)": ["BSL-1.0"],
    "Boost Software License - Version 1.0 - August 17th, 2003\n\nPermission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and accompanying documentation covered by\nthis license (the \"Software\") to use it.": ["BSL-1.0"],
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.": ["OFL-1.1"],
    "The contents of this file are subject to the terms of the\nCommon Development and Distribution License (the \"License\").": ["CDDL"],
    "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE\nVersion 2, December 2004": ["WTFPL"],
    CC.format(""): ["CC-BY"],
    CC.format("-ShareAlike"): ["CC-BY-SA"],
    CC.format("-NonCommercial"): ["CC-BY-NC"],
    CC.format("-NoDerivatives"): ["CC-BY-ND"],
    CC.format("-NonCommercial-ShareAlike"): ["CC-BY-NC-SA"],
    CC.format("-NonCommercial-NoDerivatives"): ["CC-BY-NC-ND"],
    "To the extent possible under law, the author has waived all rights. CC0 1.0 applies.": ["CC0-1.0"],
    "Copyright 2021 Some Company. All rights reserved.": ["Proprietary"],
    "A story about nothing in particular.": [],
}


def test_notices_give_their_own_names(spark):
    rows = [(i, text, "clash") for i, text in enumerate(NOTICES)] + [(900, None, None), (900, None, None), (901, "", None)]
    found = recognise(spark.createDataFrame(rows, "doc_id long, text string, licences string")).collect()
    wrong = {text[:60]: r.licences for text, r in zip(NOTICES, sorted(found)) if r.licences != NOTICES[text]}
    assert not wrong, wrong
    assert len(found) == len(rows) and not any(r.licences for r in found if r.doc_id >= 900)
    assert len({name for names in NOTICES.values() for name in names}) >= 28
