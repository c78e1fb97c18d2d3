"""Small reports for looking into an estate's data, such as when a figure in a mart is questioned.

Each shows one step that the marts take in passing: what a file holds, which rows a rule keeps, or what a
cleaning rule does to the values. Every public function takes a session and a data folder.
"""
