-- An expression: a lead-in as group 1, then the quoted password. Letter case is spelled out
-- where Unicode case folding would match more than ASCII.
'(?s)\b((?:(?i:identified[\s\v]+(?:with[\s\v]+(?-i:\w+)[\s\v]+)?by)'
|| '|(?i:pa)[sS][sS](?i:word)[\s\v]*=)[\s\v]*)'
|| '(?:''(?:[^''\\]|\\.?|'''')*''?|"(?:[^"\\]|\\.?|"")*"?)'
