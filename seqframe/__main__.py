from seqframe.cli import main

main()
