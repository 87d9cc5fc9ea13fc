-- uses: parse_label_dictionary
SELECT code, label, status FROM parse_label_dictionary WHERE domain = 'country'
